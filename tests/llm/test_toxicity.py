"""Tests for learning sentence-level toxicity scores from document-level labels."""

import random

import pytest
from pyspark.sql import functions as F

from holdfast.llm import queries
from holdfast.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from holdfast.operators.frames import create_small_dataframe
from holdfast.sources.raw import RawData
from tests.llm.corpora import EDGE_CASE_ROWS, documents, get_sorted_ids, generate_text

LABEL_SCHEMA = "doc_id long, toxic int"
# Nonsense words used as placeholders for insults.
TOXIC_WORDS = ("blorg", "snarf", "quux")


def sentences(seed: int, count: int) -> list[str]:
    return [
        f"{generate_text(1_000 * seed + i, 8, vocabulary=300)}." for i in range(count)
    ]


def test_model_trained_on_document_labels_locates_toxic_sentence(spark):
    rng, texts, labels = random.Random(0), [], []
    for doc_id in range(600):
        doc_sentences = sentences(doc_id, rng.randrange(1, 12))
        if toxic := doc_id % 5 == 0:
            index = rng.randrange(len(doc_sentences))
            doc_sentences[index] = f"{rng.choice(TOXIC_WORDS)} {doc_sentences[index]}"
        texts.append(" ".join(doc_sentences))
        labels.append((doc_id, int(toxic != (doc_id % 97 == 0))))
    labels = create_small_dataframe(spark, labels, LABEL_SCHEMA)
    model = train_toxicity(documents(spark, texts), labels, max_per_class=300)

    clean_text = " ".join(sentences(999, 30))
    toxic_sentence = "É w1, SNARF!"
    unseen_texts = [clean_text, f"{clean_text} {toxic_sentence} {clean_text}"]
    non_toxic, toxic = (
        score_toxicity(documents(spark, unseen_texts), model).sort("doc_id").collect()
    )
    assert (non_toxic.predicted, non_toxic.offending, toxic.predicted) == (0, [], 1)
    assert [unseen_texts[1][start:end] for start, end, _ in toxic.offending] == [
        toxic_sentence
    ]


def test_document_score_is_noisy_or_of_sentence_scores():
    model = ToxicityModel({"blorg": 0.2, "snarf-": 0.5}, leak=0.0)
    score, spans = model.judge("Blorg. Fine.\nsnarfing blorg")
    assert [span[:2] for span in spans] == [(0, 6), (13, 27)]
    assert score == pytest.approx(1 - (1 - spans[0][2]) * (1 - spans[1][2]))


def test_detects_unseen_inflection_by_stem(spark):
    texts = [
        " ".join(sentences(doc_id, 3)) + " Snarfing is fine." for doc_id in range(120)
    ]
    for doc_id in range(0, 120, 6):
        texts[doc_id] += f" You snarfog{doc_id}!"
    labels = create_small_dataframe(
        spark, [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(120)], LABEL_SCHEMA
    )
    model = train_toxicity(documents(spark, texts), labels)
    assert model.judge("Snarfing")[0] < 0.3 <= model.judge("Snarfogs")[0]
    assert get_sorted_ids(
        drop_toxic(documents(spark, ["Snarfing", "Snarfogs"]), model)
    ) == [0]


@pytest.mark.parametrize("tables", ["medium_dir", "large_dir"])
def test_held_out_recall_and_false_positive_rate_meet_thresholds(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    scores_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = scores_df.join(RawData(spark, data_dir).table("labels"), "doc_id")
    positive_rate_by_label = dict(
        labelled_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] >= 0.8 and positive_rate_by_label[0] <= 0.03


def test_held_out_labels_do_not_leak_into_training(spark, medium_dir, tmp_path):
    raw_data = RawData(spark, medium_dir)
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    raw_data.table("labels").withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    raw_data.table("documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert queries.toxicity_model(spark, str(tmp_path)) == queries.toxicity_model(
        spark, medium_dir
    )


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(4, 0)],
        [(1, 1)],
        [(5, 1), (5, 0), (6, 1), (None, 1), (2, None), (3, 0), (99, 1)],
    ],
)
def test_edge_case_rows_and_labels_produce_valid_scores(spark, odd, labels):
    rows = score_toxicity(
        odd, train_toxicity(odd, create_small_dataframe(spark, labels, LABEL_SCHEMA))
    ).collect()
    assert get_sorted_ids(rows) == get_sorted_ids(EDGE_CASE_ROWS)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )


def test_drops_only_toxic_rows(odd, nothing):
    model = ToxicityModel({"twice": 1.0}, leak=0.01)
    filtered_df = drop_toxic(odd, model)
    assert filtered_df.columns == odd.columns
    assert get_sorted_ids(filtered_df) == get_sorted_ids(
        [row for row in EDGE_CASE_ROWS if row[0] != 5]
    )
    assert (
        drop_toxic(nothing, model).isEmpty()
        and score_toxicity(nothing, model).isEmpty()
    )
