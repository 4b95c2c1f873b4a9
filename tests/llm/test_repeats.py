"""Tests for line, sentence and paragraph deduplication."""

import random

from pyspark.sql import functions as F

from holdfast.llm.repeats import LINES, PARAGRAPHS, remove_duplicate_spans
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support.plans import assert_distributed

FOOTER = "All rights are reserved by the authors"


def run_remove_repeats(docs, *args, **kwargs):
    return remove_duplicate_spans(docs, *args, **kwargs).sort("doc_id").collect()


def test_line_deduplication_matches_sequential_reference(spark):
    rng = random.Random(0)
    lines = [generate_text(seed, seed % 8) for seed in range(300)] + [FOOTER] * 150
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(8))) for _ in range(200)]
    seen, expected = set(), []
    for text in texts:
        retained_lines = []
        for line in text.splitlines(keepends=True):
            if len(line.strip()) < LINES.min_chars or line.strip() not in seen:
                retained_lines.append(line)
            seen.add(line.strip())
        expected.append("".join(retained_lines))
    assert [
        row.text for row in run_remove_repeats(documents(spark, texts), [LINES])
    ] == expected


def test_matches_normalised_text_and_reports_original_offsets(spark):
    variant = "ＡLL  rights are\treserved by the AUTHORS \r\n"
    original_text = f"🙂 é\n{variant}{FOOTER}\nend\n{FOOTER}"
    first, second = run_remove_repeats(documents(spark, [FOOTER, original_text]))
    assert (first.text, first.removed, second.text) == (FOOTER, [], "🙂 é\nend\n")
    assert [original_text[start:end] for start, end in second.removed] == [
        f"{variant}{FOOTER}\n",
        FOOTER,
    ]
    assert (second.n_removed, second.removed_chars) == (
        2,
        len(original_text) - len(second.text),
    )


def test_sentence_matching_removes_duplicate_passage_within_line(spark):
    passage = " ".join(f"{generate_text(seed, 12)}." for seed in range(5))
    texts = [
        f"{generate_text(seed, 9)}! {passage} {generate_text(seed + 5, 9)}"
        for seed in (10, 11)
    ]
    first, second = run_remove_repeats(documents(spark, texts))
    assert (first.text, second.text) == (texts[0], texts[1].replace(f"{passage} ", ""))


def test_removes_short_sentences_only_within_duplicate_passages(spark):
    passage = (
        f"Yes. {generate_text(1, 12)}. No! Why not? {generate_text(2, 12)}. The end."
    )
    texts = [
        f"{generate_text(seed, 9)}! {passage} {generate_text(seed + 5, 9)}"
        for seed in (10, 11)
    ]
    texts += [
        f"Yes. {generate_text(3, 12)}. No! Why not? {generate_text(4, 12)}. The end.",
        "Yes.",
        "Yes.",
    ]
    expected = [texts[0], texts[1].replace(f"{passage} ", ""), *texts[2:]]
    assert [row.text for row in run_remove_repeats(documents(spark, texts))] == expected


def test_deduplicates_whole_paragraphs_keeping_lowest_rank(spark):
    paragraph = f"{FOOTER}\nand by their heirs"
    docs = documents(spark, [f"{paragraph}\n \nrest", f"start\n\n{paragraph}", FOOTER])
    rows = run_remove_repeats(docs, [PARAGRAPHS], rank=-F.col("doc_id"))
    assert [row.text for row in rows] == ["rest", f"start\n\n{paragraph}", FOOTER]


def test_preserves_edge_case_rows(odd, nothing):
    result_df = remove_duplicate_spans(odd.repartition(5))
    assert_distributed(result_df)
    expected = [(doc_id, text or "") for doc_id, text, _ in EDGE_CASE_ROWS]
    assert sorted((row[:2] for row in result_df.collect()), key=str) == sorted(
        expected, key=str
    )
    assert remove_duplicate_spans(nothing).isEmpty()
