"""Finding and redacting credentials that come in several parts, in built-in functions only.

Some patterns are findings by themselves. Others, such as a random-looking word, a user name or a
host, are everywhere and mean little. Such a weak candidate is reported only if an interval join
finds a complementary part near it in the same scope: a secret for an identifier or an endpoint,
and one of those two for a secret. A scope ends at a blank line or before a ``[section]`` line.
A scope that starts with such a line is one record, so its parts link at any distance.

Only the positions of the parts are shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)

from votegaps.llm.documents import (
    ROW_KEY,
    join_annotations,
    let_bind,
    keyed_texts,
    with_updated_text,
)
from votegaps.scratch import materialize


class DetectionRule(NamedTuple):
    """A pattern for one part. Its span is what ``value`` matches, straight after ``lead``."""

    name: str
    role: str
    lead: str
    value: str
    min_length: int = 1


def _assignment_pattern(names: str) -> str:
    return rf"""(?i:{names})["']? *[:=] *["']?"""


_VALUE_PATTERN = "[A-Za-z0-9+/_.=-]+"
_USER_INFO_PATTERN = r"[^\s/:@]++"

# Findings by themselves.
STRONG_RULES = (
    DetectionRule(
        "assign",
        "secret",
        _assignment_pattern("password|passwd|secret|token|api_?key"),
        _VALUE_PATTERN,
        6,
    ),
    DetectionRule("access", "identifier", "", "AKIA[A-Z0-9]{16,}"),
    DetectionRule("hex", "secret", "", "[0-9a-f]{24,}"),
)

# Findings only beside a complementary part.
WEAK_RULES = (
    DetectionRule(
        "passphrase",
        "secret",
        _assignment_pattern(
            "(?<![a-z])(?:pwd|pass(?:word|wd|phrase)?|(?:access|account|secret)_?key)"
        ),
        r"""[^\s"',;\[][^\s"',;]*""",
        4,
    ),
    DetectionRule(
        "url_password",
        "secret",
        f"://{_USER_INFO_PATTERN}:",
        r"[^\s/@\[][^\s/@]*+(?=@)",
    ),
    DetectionRule(
        "random_word",
        "secret",
        r"(?<![\w+/-])",
        r"(?=[\w+/-]{20})(?=[\w+/-]*?\d)(?=[\w+/-]*?[a-z])(?=[\w+/-]*?[A-Z])[\w+/-]++={0,2}",
    ),
    DetectionRule(
        "account",
        "identifier",
        _assignment_pattern(
            "(?<![a-z])(?:user(?:_?name)?|login|uid|(?:client|key|account|app|user)_?s?id)"
        ),
        r"[\w.@-]+",
        2,
    ),
    DetectionRule(
        "url_user", "identifier", "://", rf"(?!\[){_USER_INFO_PATTERN}(?=:[^\s/@]++@)"
    ),
    DetectionRule("temporary_access", "identifier", "", "ASIA[A-Z0-9]{16,}"),
    DetectionRule("url", "endpoint", r"://(?:[^\s/@]++@)?", r"""[\w-][!#-&(-;=?-~]*"""),
    DetectionRule(
        "host",
        "endpoint",
        _assignment_pattern("(?<![a-z])(?:host(?:_?name)?|server|endpoint)"),
        r"[\w.-]++(?!://)(?::\d+)?",
        2,
    ),
)

_SCOPE_END_RULE = DetectionRule(
    "scope_end", "scope_end", "", r"\n(?=[ \t\r]*+\n|\[[\w .-]++\][ \t\r]*+\n)"
)
_SECTION_RULE = DetectionRule(
    "section", "section", r"(?:\A\x{FEFF}?|\n)", r"\[[\w .-]++\](?=[ \t\r]*+\n)"
)
_ALL_RULES = (*STRONG_RULES, *WEAK_RULES, _SCOPE_END_RULE, _SECTION_RULE)

_SPAN_FIELDS = [
    *("start", "rank", "end", "kind", "role", "strong"),
    *("match_start", "byte_start", "byte_end", "in_section"),
]


def scan_secrets(docs: DataFrame, reach: int = 300) -> DataFrame:
    """Each row's ``doc_id`` and its ``spans``, ordered by start and then as the kinds are listed.

    A span has a ``kind``, a ``role``, whether it is ``strong``, and ``start`` and ``end`` in code
    points from 0, the end excluded. Matches of one kind do not overlap, but kinds may. Parts link
    anywhere in the scope of a ``[section]``, and in other scopes if at most ``reach`` code points
    lie between them. A null or empty text has no spans, and repeated rows each get theirs.

    A span covers the value alone. ``match_start`` is where its whole match starts, with what leads
    up to the value, such as ``token = ``.
    """
    scanned = join_annotations(docs, _aggregate_findings(docs, reach))
    fields = ("kind", "role", "strong", "start", "end", "match_start")
    spans = transform("spans", lambda span: struct(*(span[f].alias(f) for f in fields)))
    return scanned.select("row.doc_id", coalesce(spans, array()).alias("spans"))


def redact_secrets(
    docs: DataFrame, reach: int = 300, mark: str = "[REDACTED]"
) -> DataFrame:
    """``docs`` with ``mark`` in place of each secret and identifier that ``scan_secrets`` finds.

    Spans that touch or overlap share one mark, and endpoints stay. No row is dropped, and rows
    without findings are unchanged, null texts too. A column ``n_chars`` follows the new text.
    """
    text = let_bind(
        col("row.text").cast("binary"), lambda raw: _build_redacted_text(raw, mark)
    )
    return with_updated_text(
        join_annotations(docs, _compute_unredacted_ranges(docs, reach)),
        col("hidden").isNotNull(),
        text,
    )


def _aggregate_findings(docs: DataFrame, reach: int) -> DataFrame:
    spans = sort_array(collect_list(struct(*_SPAN_FIELDS)))
    return (
        _select_reportable_matches(docs, reach)
        .groupBy(*ROW_KEY)
        .agg(spans.alias("spans"))
    )


def _select_reportable_matches(docs: DataFrame, reach: int) -> DataFrame:
    """The strong parts, and the weak ones that are not inside a surer part and have a partner."""
    if reach < 1:
        raise ValueError("reach must be positive")
    own, other = col("own"), col("other")
    surer = ((other["rank"] < own["rank"]) & (other["role"] == own["role"])) | (
        (own["kind"] == "random_word") & (other["role"] != "secret")
    )
    covered = surer & (other["start"] <= own["start"]) & (own["end"] <= other["end"])
    distance = greatest(other["start"] - own["end"], own["start"] - other["end"])
    linked = distance.between(0, reach) & (
        (own["role"] == "secret") != (other["role"] == "secret")
    )

    parts = materialize(_extract_candidates(docs))
    parts = _filter_weak_matches(parts, reach, ~bool_or(covered))
    near = _filter_weak_matches(
        parts.filter(~col("in_section")), reach, bool_or(linked)
    )
    return near.unionByName(_filter_by_scope(parts.filter("in_section")))


def _filter_by_scope(parts: DataFrame) -> DataFrame:
    """The strong parts, and the weak ones with a complementary part anywhere else in the scope."""
    scope = Window.partitionBy(*ROW_KEY, "scope")

    def beside(partner: Column) -> Column:
        before = F.min(when(partner, col("end"))).over(scope) <= col("start")
        return before | (F.max(when(partner, col("start"))).over(scope) >= col("end"))

    is_secret = col("role") == "secret"
    linked = when(is_secret, beside(~is_secret)).otherwise(beside(is_secret))
    return (
        parts.withColumn("stays", col("strong") | linked).filter("stays").drop("stays")
    )


def _filter_weak_matches(parts: DataFrame, reach: int, stays: Column) -> DataFrame:
    """Join each weak part, as ``own``, with every ``other`` near it, itself included."""
    weak = _explode_to_range_bins(
        parts.filter(~col("strong")), "own", reach, margin=reach
    )
    sifted = (
        weak.join(
            _explode_to_range_bins(parts, "other", reach, margin=0),
            [*ROW_KEY, "scope", "stretch"],
        )
        .groupBy(*ROW_KEY, "scope", "own")
        .agg(stays.alias("stays"))
        .filter("stays")
    )
    return parts.filter("strong").unionByName(sifted.select(*ROW_KEY, "scope", "own.*"))


def _explode_to_range_bins(
    parts: DataFrame, name: str, width: int, margin: int
) -> DataFrame:
    """Repeat each part for the stretches of text that it touches, which hold few parts each."""
    first, last = (
        floor(at / width) for at in (col("start") - margin, col("end") + margin)
    )
    stretch = explode(sequence(first, last)).alias("stretch")
    return parts.select(*ROW_KEY, "scope", stretch, struct(*_SPAN_FIELDS).alias(name))


def _extract_candidates(docs: DataFrame) -> DataFrame:
    """Every candidate part with its span and the number of its scope."""
    # Without one of these a text has neither a strong part nor a partner for a weak secret.
    worth_scanning = col("text").rlike("[:=]|A[KS]IA|[0-9a-f]{24}")
    matches = _match_all_rules(col("text"))
    found = (
        keyed_texts(docs)
        .filter(worth_scanning)
        .select(*ROW_KEY, inline(matches))
        .distinct()
    )

    def listed(field: str) -> Column:
        return lit([getattr(kind, field) for kind in _ALL_RULES])[col("rank")]

    of_kind = Window.partitionBy(*ROW_KEY, "rank").orderBy("number")
    end, byte_end = (F.sum(step).over(of_kind) for step in ("step", "byte_step"))
    placed = found.repartition(*ROW_KEY).select(
        *ROW_KEY,
        "rank",
        listed("name").alias("kind"),
        listed("role").alias("role"),
        (col("rank") < len(STRONG_RULES)).alias("strong"),
        (end - col("length")).alias("start"),
        end.alias("end"),
        (end - col("match_length")).alias("match_start"),
        (byte_end - col("byte_length")).alias("byte_start"),
        byte_end.alias("byte_end"),
    )
    ends_scope, is_section = (
        col("kind") == kind.name for kind in (_SCOPE_END_RULE, _SECTION_RULE)
    )
    so_far = Window.partitionBy(*ROW_KEY).orderBy("start")
    in_section = F.last(when(ends_scope | is_section, is_section), True).over(so_far)
    scoped = placed.withColumns(
        {
            "scope": count_if(ends_scope).over(so_far),
            "in_section": in_section.eqNullSafe(True),
        }
    )
    long_enough = col("end") - col("start") >= listed("min_length")
    return scoped.filter(~ends_scope & ~is_section & long_enough)


def _match_all_rules(text: Column) -> Column:
    """Names, hosts and scopes abound, but only matter in a text with a secret or a strong part."""
    telling, others = [], []
    for rank, kind in enumerate(_ALL_RULES):
        is_telling = kind in STRONG_RULES or kind.role == "secret"
        (telling if is_telling else others).append(_match_rule(text, rank))
    return let_bind(
        concat(*telling), lambda few: when(size(few) > 0, concat(few, *others))
    )


def _match_rule(text: Column, rank: int) -> Column:
    """For each match of a kind, its and its value's length, and how far it ends after the last."""
    kind = _ALL_RULES[rank]
    pattern = f"{kind.lead}({kind.value})"

    def measure(match: Column, number: Column) -> Column:
        passed = concat(match["before"], match["whole"])
        return struct(
            lit(rank).alias("rank"),
            number.alias("number"),
            length(passed).alias("step"),
            octet_length(passed).alias("byte_step"),
            length(match["whole"]).alias("match_length"),
            length(match["value"]).alias("length"),
            octet_length(match["value"]).alias("byte_length"),
        )

    def measured(values: Column) -> Column:
        zipped = arrays_zip(
            split(text, pattern), regexp_extract_all(text, lit(pattern), 0), values
        ).cast("array<struct<before: string, whole: string, value: string>>")
        matches = transform(F.slice(zipped, 1, array_size(values)), measure)
        return when(array_size(values) > 0, matches).otherwise(array())

    return let_bind(regexp_extract_all(text, lit(pattern), 1), measured)


def _compute_unredacted_ranges(docs: DataFrame, reach: int) -> DataFrame:
    """Per document, the byte ranges that stay before each hidden stretch, and where the rest is."""
    spans = _select_reportable_matches(docs, reach).filter(col("role") != "endpoint")
    earlier = Window.partitionBy(*ROW_KEY).orderBy("byte_start", "rank")
    resume = F.max("byte_end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    opens = col("resume").isNull() | (col("resume") < col("byte_start"))
    stays = struct(zeroifnull("resume").alias("start"), col("byte_start").alias("end"))
    return (
        spans.withColumn("resume", resume)
        .groupBy(*ROW_KEY)
        .agg(
            sort_array(collect_list(when(opens, stays))).alias("hidden"),
            F.max("byte_end").alias("rest"),
        )
    )


def _build_redacted_text(raw: Column, mark: str) -> Column:
    """Cuts are made in bytes, as finding a code point would take a walk from the text's start."""

    def piece(start: Column, end: Column) -> Column:
        return substring(raw, (start + 1).cast("int"), (end - start).cast("int")).cast(
            "string"
        )

    pieces = transform("hidden", lambda stays: piece(stays["start"], stays["end"]))
    return concat_ws(mark, pieces, piece(col("rest"), length(raw)))
