"""Mine log message templates whose slots hold words as well as numbers.

Training uses only the distinct message shapes (messages with numbers masked), not the raw log
lines. A number is always a slot, as is a list of numeric items of any length. A word becomes a slot
when enough templates for the same event differ only in that word. Templates that become identical
are merged, which can expose further slots, so the step repeats until convergence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    bool_or,
    col,
    collect_set,
    count_distinct,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    transform,
    when,
    xxhash64,
)

from votegaps.operators.joins import join_lookup, join_skewed
from votegaps.schemas import STATE_ROUND
from votegaps.scratch import materialize, release

SLOT = "<*>"

# A quoted phrase counts as a single word.
_WORD_PATTERN = r'"[^"]++"|[\p{L}\p{M}]++'

# A list of three or more items that each contain a digit, e.g. "r1=7 r2=0 r3=12", is one number.
# The digits are listed explicitly because the JVM matches a negated range many times more slowly.
_NUMERIC_ITEM_PATTERN = r'[^ "0123456789]*+[0-9][^ "]*+'
_NUMBER_PATTERN = (
    rf"(?<![^ ]){_NUMERIC_ITEM_PATTERN}(?: {_NUMERIC_ITEM_PATTERN}){{2,}}+|[0-9]++"
)

_TOKEN_PATTERN = rf"(?s)({_NUMBER_PATTERN}|{_WORD_PATTERN}|.)"
_MASKED_NUMBER = "0"
_SHAPE_KEY = ["evento", "shape"]


def learn_templates(logs: DataFrame, min_variants: int = 3) -> DataFrame:
    """Map each ``evento`` and message ``shape`` to its ``template`` and slot positions (``slots``).

    At least half of a message's words stay fixed, so unrelated short messages do not merge.
    """
    tokens = transform(_tokenize("shape"), _null_if_numeric)
    shapes = (
        logs.select("evento", _masked_message().alias("shape"))
        .distinct()
        .withColumn("tokens", tokens)
    )
    shapes = materialize(shapes.withColumn("words", _word_count(col("tokens"))))
    while not (
        generalized := materialize(_generalize_shapes(shapes, min_variants))
    ).isEmpty():
        previous = shapes
        shapes = materialize(
            shapes.join(generalized, _SHAPE_KEY, "left_anti").unionByName(generalized)
        )
        release(previous, generalized)
    slots = transform("tokens", lambda token, i: when(token.isNull(), i))
    template = array_join("tokens", "", SLOT)
    return shapes.select(
        *_SHAPE_KEY, template.alias("template"), array_compact(slots).alias("slots")
    )


def assign_templates(logs: DataFrame, templates: DataFrame) -> DataFrame:
    """Add the template, a stable template id and the ``slot_values`` to each log line.

    Substituting the values into the slots reconstructs the message. All three columns are null for
    shapes missing from ``templates``.
    """
    slot_tokens = F.filter(
        _tokenize("mensagem"), lambda _, i: array_contains("slots", i)
    )
    slot_values = when(size("slots") > 0, slot_tokens).when(size("slots") == 0, array())
    template_id = when(col("template").isNotNull(), xxhash64("evento", "template"))
    return join_lookup(
        logs.withColumn("shape", _masked_message()), templates, _SHAPE_KEY, "left"
    ).select(
        *STATE_ROUND,
        *("id", "arquivo", "evento", "mensagem"),
        template_id.alias("template_id"),
        "template",
        slot_values.alias("slot_values"),
    )


def _generalize_shapes(shapes: DataFrame, min_variants: int) -> DataFrame:
    """Return the shapes that gain slots in one iteration. Slots are nulls in ``tokens``."""
    generalized_tokens = transform(
        "tokens", lambda token, i: when(~array_contains("opened", i), token)
    )
    return (
        _find_variable_words(shapes, min_variants)
        .groupBy(*shapes.columns)
        .agg(collect_set("at").alias("opened"))
        .withColumn("tokens", generalized_tokens)
        .filter(2 * _word_count(col("tokens")) >= col("words"))
        .drop("opened")
    )


def _find_variable_words(shapes: DataFrame, min_variants: int) -> DataFrame:
    """Return one row per shape and position (``at``) whose word varies within the same context."""
    token = col("token")
    context_tokens = transform("tokens", lambda other, i: when(i != col("at"), other))
    candidates = (
        shapes.select("*", posexplode("tokens").alias("at", "token"))
        .filter(token.isNull() | _is_word(token))
        .withColumn(
            "context", xxhash64("evento", "at", array_join(context_tokens, "", SLOT))
        )
    )
    # If a template already has a slot in this context, any word there is a value of that slot.
    variant_count = count_distinct(token)
    has_slot = bool_or(token.isNull())
    is_variable = (variant_count >= min_variants) | ((variant_count > 0) & has_slot)
    variable_contexts = (
        candidates.groupBy("context").agg(is_variable.alias("varies")).filter("varies")
    )
    return join_skewed(
        candidates.dropna(subset="token"), variable_contexts, ["context"], "left_semi"
    )


def _masked_message() -> Column:
    return regexp_replace("mensagem", "[0-9]+", _MASKED_NUMBER)


def _tokenize(text_column: str) -> Column:
    return regexp_extract_all(text_column, lit(_TOKEN_PATTERN))


def _null_if_numeric(token: Column) -> Column:
    return when(~token.contains(_MASKED_NUMBER), token)


def _is_word(token: Column) -> Column:
    return token.rlike(_WORD_PATTERN)


def _word_count(tokens: Column) -> Column:
    return size(F.filter(tokens, _is_word))
