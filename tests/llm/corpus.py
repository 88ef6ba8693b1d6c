"""Small test corpora. All texts, including credentials, are synthetic."""

import random
import re

from votegaps.session import create_local_dataframe

SYLLABLES = "ba be di do fu ka ko la li mo na ne ra ri su ta to vé za ñu".split()
STOP_WORDS = "the of and to a in is that".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def ascii_lower(text):
    return text.encode().lower().decode()


def generate_text(seed, n_words, line_words=12):
    """Generate deterministic synthetic text with one sentence per line."""
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.35:
            return rng.choice(STOP_WORDS)
        return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))

    words = [generate_word() for _ in range(n_words)]
    lines = (
        words[start : start + line_words] for start in range(0, n_words, line_words)
    )
    return "\n".join(" ".join(line).capitalize() + "." for line in lines)


def replace_random_words(text, seed, n_replacements):
    """Return ``text`` with up to ``n_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_replacements):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_texts():
    base_text = generate_text("story", 150)
    passage = generate_text("passage", 200)
    revisions = [generate_text("drift", 120)]
    for step in range(12):
        revisions.append(replace_random_words(revisions[-1], step, 2))
    return [
        *(None, "", " \t\r\n\v\f", None, "\n\n\n", "\x00", "\x00\x00", "x\x1cy"),
        *("one", "ONE", "one two", "one  two\n", "onetwo"),
        *("a b c d e", "a b c d e f", "a a a a a a a a a", "a a a a a"),
        *(
            "É é",
            "é é",
            "e\u0301 é",
            "no\xa0break",
            "nobreak",
            "İstanbul ΟΔΥΣΣΕΥΣ ǅ ﬁ ẞ",
        ),
        *("日本語のテキスト。한국어 😀👍🏽", "it's we'LL ''s 'tis 3.14 ½²"),
        "a<|endoftext|>b <|ENDOFTEXT|>",
        *(
            base_text,
            base_text,
            base_text.replace(" ", "  "),
            base_text.upper(),
            base_text + " ",
        ),
        *(replace_random_words(base_text, seed, seed % 7) for seed in range(25)),
        *revisions,
        *(
            f"{generate_text(n, 5 * n)}\n{passage}\n{generate_text(-n - 100, 3 * n)}"
            for n in range(14)
        ),
        *(generate_text(seed, 20 + seed % 90) for seed in range(1000, 1060)),
        *(
            passage + "\n" + passage,
            "same line\n" * 40,
            "z" * 3000,
            "ab" * 700 + " end",
        ),
        generate_text("long", 30_000),
        f'😀é TOKEN = "{"0f" * 20}" and AKIA{"Q7" * 8}\ntoken: token: abcdefg passwd=short',
        f"api_key='AKIA{'A' * 16}' {'a' * 23} {'b' * 24} AKIA{'B' * 15} ſecret=abcdefgh",
        f"{generate_text(7, 40)}\nAll rights\nRESERVED. Released under the MIT license.",
    ]


def create_docs_df(spark, rows):
    """Create a ``(doc_id, text)`` DataFrame with up to four partitions."""
    return create_local_dataframe(spark, rows, "doc_id long, text string").coalesce(4)


def collect_by_doc_id(df, *columns):
    """Collect ``columns`` into a dict keyed by ``doc_id``, asserting that the ids are unique."""
    rows = df.select("doc_id", *columns).collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: tuple(row[1:]) if len(columns) > 1 else row[1] for row in rows}
