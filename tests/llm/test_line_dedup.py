import pytest

from tests.llm.corpus import (
    collect_by_doc_id,
    create_docs_df,
    generate_text,
    split_words,
)
from votegaps.llm import queries
from votegaps.llm.line_dedup import deduplicate_lines, drop_repeated_chunks


def test_keeps_only_first_occurrence_of_duplicate_chunks(spark, corpus_dir, corpus):
    first_occurrence_ends, expected = {}, {}
    for doc_id in sorted(corpus):
        lines = corpus[doc_id].split("\n")
        nonblank_indices = [i for i, line in enumerate(lines) if split_words(line)]
        removed_indices, n_chunks = set(), 0
        for start, end in zip(nonblank_indices, nonblank_indices[1:]):
            chunk = tuple(lines[start : end + 1])
            if first_occurrence_ends.setdefault(chunk, (doc_id, end)) < (doc_id, start):
                removed_indices.update(range(start, end + 1))
                n_chunks += 1
        retained_lines = [
            line for i, line in enumerate(lines) if i not in removed_indices
        ]
        expected[doc_id] = ("\n".join(retained_lines), n_chunks, len(removed_indices))

    result = queries.line_dedup(spark, corpus_dir)
    assert (
        collect_by_doc_id(result, "text", "n_removed_chunks", "n_removed_lines")
        == expected
    )
    assert any(n_chunks for _, n_chunks, _ in expected.values())


def test_removes_duplicate_passage_at_any_offset_and_keeps_other_lines(spark):
    passage = generate_text("passage", 12 * 60)
    surrounding_text = {
        n: (generate_text(n, 12 * n), generate_text(-n - 50, 24)) for n in range(1, 9)
    }
    rows = [
        (n, f"{prefix}\n{passage}\n{suffix}")
        for n, (prefix, suffix) in surrounding_text.items()
    ]
    deduplicated = collect_by_doc_id(
        drop_repeated_chunks(create_docs_df(spark, rows)), "text"
    )
    assert deduplicated.pop(1) == rows[0][1]
    for n, text in deduplicated.items():
        assert text == "\n".join(surrounding_text[n])


@pytest.mark.parametrize("min_lines", [2, 3])
def test_fully_removes_short_duplicate_passages_in_any_context(spark, min_lines):
    texts, expected = [], []
    for n in range(140):
        n_lines = 2 + n % 7
        passage = generate_text(f"passage {n}", 30 * n_lines, 30).replace(
            "\n", "\n" * (1 + n % 2)
        )
        for is_duplicate in (False, True):
            prefix, suffix = (
                generate_text(f"{side} {n} {is_duplicate}", 12 + n % 50)
                for side in "ab"
            )
            texts.append(f"{prefix}\n{passage}\n{suffix}")
            expected.append(
                f"{prefix}\n{suffix}"
                if is_duplicate and n_lines >= min_lines
                else texts[-1]
            )
    deduplicated = deduplicate_lines(
        create_docs_df(spark, enumerate(texts)), min_lines=min_lines
    )
    assert collect_by_doc_id(deduplicated, "text") == dict(enumerate(expected))


def test_keeps_first_chunk_of_consecutive_identical_lines(spark):
    docs = create_docs_df(spark, [(1, "same\n" * 9 + "end")])
    assert collect_by_doc_id(deduplicate_lines(docs), "text") == {1: "same\nsame\nend"}


def test_fully_duplicated_text_becomes_empty(spark):
    texts = [generate_text(n, 12 * (n % 9 + 2)) for n in range(30)]
    deduplicated = collect_by_doc_id(
        deduplicate_lines(create_docs_df(spark, enumerate(texts * 2))), "text"
    )
    assert deduplicated == dict(enumerate(texts + [""] * 30))


def test_keeps_single_repeated_line(spark):
    rows = [
        (n, f"{generate_text(n, 36)}\nA common footer.\n{generate_text(n + 100, 36)}")
        for n in range(20)
    ]
    rows += [(20, "A common footer."), (21, "A common footer.")]
    assert collect_by_doc_id(
        deduplicate_lines(create_docs_df(spark, rows)), "text"
    ) == dict(rows)


def test_treats_duplicate_rows_as_one_document_and_sorts_null_ids_last(spark):
    text = "first line\nsecond line"
    result = deduplicate_lines(
        create_docs_df(spark, [(None, text), (3, text), (3, text)])
    )
    assert sorted(map(tuple, result.collect()), key=str) == [
        (3, text, 0, 0),
        (3, text, 0, 0),
        (None, "", 1, 2),
    ]
