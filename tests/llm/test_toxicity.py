import math
import random
import re
import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bankspark.llm import toxicity
from bankspark.llm.queries import train_toxicity_model, toxicity_scores
from bankspark.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from bankspark.llm.words import ALPHANUMERIC_WORD
from tests.llm.corpora import (
    make_documents_df,
    collect_multiset,
    to_multiset,
    make_edge_case_rows,
    generate_text,
    read_rows,
    with_clashing_columns,
)

# Insults made up for the test.
INSULTS = ["grubnik", "snarflet", "blorgon"]
FIXED_WEIGHT_MODEL = ToxicityModel({"grubnik": 20.0, "snarf*": 10.0}, bias=-10.0)


def make_labels_df(spark, rows: list[tuple]):
    labels_df = spark.createDataFrame(rows, "doc_id long, verdict int")
    return with_clashing_columns(labels_df).withColumn("toxic", labels_df["verdict"])


def make_toxic_corpus(doc_ids: range) -> tuple[list[tuple], dict]:
    """Return document rows and their toxic sentences by ID. Every fifth document has one toxic sentence."""
    rows, toxic_sentences = [], {}
    for doc_id in doc_ids:
        rng = random.Random(doc_id)
        sentences = [
            f"É {generate_text(rng.random(), 8, 300)}"
            for _ in range(rng.randint(2, 40))
        ]
        if doc_id % 5 == 0:
            toxic_sentences[doc_id] = (
                f"You {rng.choice(INSULTS)} {generate_text(doc_id, 4, 300)}"
            )
            sentences.insert(rng.randrange(len(sentences)), toxic_sentences[doc_id])
        rows.append((doc_id, ". ".join(sentences)))
    return rows, toxic_sentences


@pytest.mark.parametrize("bounds", [{}, {"max_documents": 250, "max_cue_uses": 400}])
def test_model_trained_on_document_labels_locates_toxic_sentences(spark, bounds):
    rows, toxic_sentences = make_toxic_corpus(range(300))
    labels = [(doc_id, int(doc_id in toxic_sentences)) for doc_id, _ in rows] + [
        (None, 1),
        (1, None),
        (0, 0),
        (999, 1),
    ]
    model = fit_toxicity(
        make_documents_df(spark, rows + make_edge_case_rows()),
        make_labels_df(spark, labels),
        **bounds,
    )

    held_out_rows, toxic_sentences = make_toxic_corpus(range(300, 400))
    texts = dict(held_out_rows)
    scored = (
        score_toxicity(make_documents_df(spark, held_out_rows), model)
        .filter("toxic")
        .collect()
    )
    detected = {
        row.doc_id: [texts[row.doc_id][start:end] for start, end, _ in row.sentences]
        for row in scored
    }
    assert detected == {
        doc_id: [sentence] for doc_id, sentence in toxic_sentences.items()
    }


def test_training_deduplicates_toxic_examples(spark):
    rows, toxic_sentences = make_toxic_corpus(range(150))
    original_id, text = max(
        (row for row in rows if row[0] in toxic_sentences), key=lambda row: len(row[1])
    )
    duplicates = [(original_id, text)] * 25 + [
        (1000 + n, text.upper()) for n in range(25)
    ]
    duplicates += [(2000 + n, f"edit{n} {text} edit{n}") for n in range(25)]
    labels_df = make_labels_df(
        spark,
        [
            (doc_id, int(doc_id in toxic_sentences or doc_id >= 1000))
            for doc_id, _ in rows + duplicates
        ],
    )
    model = fit_toxicity(make_documents_df(spark, rows), labels_df)
    assert (
        model.weights
        and fit_toxicity(make_documents_df(spark, rows + duplicates), labels_df)
        == model
    )


def test_near_duplicate_with_added_insult_is_a_distinct_example(spark):
    clean_rows = [
        (
            n,
            ". ".join(
                generate_text(100 * n + sentence, 8, 300) for sentence in range(9)
            ),
        )
        for n in range(40)
    ]
    toxic_rows = [(100 + n, f"{text}. Grubnik") for n, text in clean_rows[:20]]
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id >= 100)) for doc_id, _ in clean_rows + toxic_rows]
    )
    docs_df = make_documents_df(spark, clean_rows + toxic_rows)
    assert collect_multiset(
        drop_toxic(docs_df, fit_toxicity(docs_df, labels_df)), "doc_id", "text"
    ) == to_multiset(clean_rows)


def noisy_or(logits: list[float]) -> float:
    return 1 - math.prod(1 - 1 / (1 + math.exp(-logit)) for logit in logits)


def reference_score(text: str | None, model: ToxicityModel) -> float:
    logits = []
    for sentence in re.split(r"\n|[.!?](?=[ \t-\r])", text or ""):
        if words := [word.lower() for word in re.findall(ALPHANUMERIC_WORD, sentence)]:
            features = [
                feature
                for word in words
                for feature in (word, word[:4].ljust(5, "*"), word[:5].ljust(6, "*"))
            ]
            logits.append(
                model.bias + sum(model.weights.get(feature, 0) for feature in features)
            )
    return noisy_or(logits)


def test_sample_scores_match_reference_implementation(spark, small):
    model = train_toxicity_model(
        spark, spark.read.parquet(f"{small}/documents.parquet"), small
    )
    expected = {
        doc_id: reference_score(text, model)
        for doc_id, text in read_rows(small, "documents", "doc_id", "text")
    }
    assert max(expected.values()) > 0.9
    assert dict(
        toxicity_scores(spark, small).select("doc_id", "score").collect()
    ) == pytest.approx(expected)


def test_gradient_matches_finite_differences():
    rng = random.Random(0)
    examples = [
        (n % 2, [rng.choices(range(5), k=rng.randrange(3)) for _ in range(1 + n % 5)])
        for n in range(30)
    ]

    def loss(params: np.ndarray) -> float:
        scores = [
            noisy_or([params[-1] + params[features].sum() for features in sentences])
            for _, sentences in examples
        ]
        likelihoods = [
            score if toxic else 1 - score for (toxic, _), score in zip(examples, scores)
        ]
        return (
            toxicity.PENALTY / 2 * np.sum(params[:-1] ** 2) - np.log(likelihoods).sum()
        )

    def to_training_row(toxic: int, sentences: list) -> dict:
        occurrences = [
            {"sentence": index, "cue": feature}
            for index, features in enumerate(sentences)
            for feature in features
        ]
        return {"toxic": toxic, "sentences": len(sentences), "uses": occurrences}

    occurrence_type = pa.struct([("sentence", pa.int64()), ("cue", pa.int64())])
    schema = pa.schema(
        [
            ("toxic", pa.int32()),
            ("sentences", pa.int64()),
            ("uses", pa.list_(occurrence_type)),
        ]
    )
    gradient = toxicity._make_loss_gradient(
        pa.Table.from_pylist(
            [to_training_row(*example) for example in examples], schema
        )
    )
    point = np.array([0.3, 1.2, 0.0, 2.0, 0.7, -2.5])
    assert gradient(point) == pytest.approx(
        [(loss(point + step) - loss(point - step)) / 2e-5 for step in 1e-5 * np.eye(6)]
    )


def test_large_vocabulary_is_not_truncated(spark):
    words = [f"x{n}word" for n in range(25_000)]
    rows = [(n, " ".join([*words, f"own{n}"])) for n in range(8)] + [
        (n, generate_text(n, 9)) for n in range(8, 80)
    ]
    model = fit_toxicity(
        make_documents_df(spark, rows),
        make_labels_df(spark, [(n, int(n < 8)) for n in range(80)]),
    )
    assert model.weights.keys() >= set(words)


def test_sentence_scores_combine_by_noisy_or(spark):
    rows = [
        (1, "Snarfing."),
        (2, "Snarfing! A snarfer\nsnarfed"),
        (3, "Snarfing.snarfer"),
    ]
    scores = dict(
        score_toxicity(make_documents_df(spark, rows), FIXED_WEIGHT_MODEL)
        .select("doc_id", "score")
        .collect()
    )
    assert scores == pytest.approx({1: 0.5, 2: 1 - 0.5**3, 3: 1}, abs=1e-4)


def test_long_document_with_single_insult_is_dropped(spark):
    clean_text = ". ".join(generate_text(n, 10) for n in range(1000))
    filtered_df = drop_toxic(
        make_documents_df(spark, [(1, clean_text), (2, f"{clean_text}. GRUBNIK")]),
        FIXED_WEIGHT_MODEL,
    )
    assert collect_multiset(filtered_df, "doc_id") == to_multiset([(1,)])


def test_handles_edge_case_rows(spark):
    docs_df = make_documents_df(
        spark, make_edge_case_rows() + [(None, "grubnik"), (8, "a grubnik")]
    )
    scores = score_toxicity(docs_df, FIXED_WEIGHT_MODEL).collect()
    assert len(scores) == docs_df.count()
    assert [row.score for row in scores if row.doc_id in (1, 2, 3)] == [0, 0, 0]
    assert drop_toxic(docs_df, FIXED_WEIGHT_MODEL).dtypes == docs_df.dtypes
    assert collect_multiset(
        drop_toxic(docs_df, FIXED_WEIGHT_MODEL), "doc_id", "text"
    ) == to_multiset(make_edge_case_rows())


@pytest.mark.parametrize("labels", [[], [(4, 0), (8, 0)], [(4, 1)], [(1, 1), (2, 0)]])
def test_drops_nothing_with_insufficient_training_data(spark, labels):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    assert drop_toxic(
        docs_df, fit_toxicity(docs_df, make_labels_df(spark, labels))
    ).count() == len(make_edge_case_rows())


def test_handles_empty_input(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        score_toxicity(
            docs_df, fit_toxicity(docs_df, make_labels_df(spark, [(1, 1)]))
        ).count()
        == 0
    )


def test_precision_and_recall_on_held_out_labels(spark, data_dir):
    source_dir = str(data_dir / "sf0.1")
    true_labels = dict(read_rows(source_dir, "labels", "doc_id", "toxic"))
    scored = toxicity_scores(spark, source_dir).collect()
    confusion_matrix = to_multiset(
        (true_labels[row.doc_id], row.predicted)
        for row in scored
        if row.held_out and row.doc_id in true_labels
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0]) > 0.8
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1]) > 0.9
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scored
    )


def test_held_out_labels_do_not_affect_scores(spark, tiny, tmp_path):
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1
        for (doc_id,) in read_rows(tiny, "documents", "doc_id")
    }
    labels = read_rows(tiny, "labels", "doc_id", "toxic")
    flipped_labels = [
        {"doc_id": doc_id, "toxic": toxic ^ held_out[doc_id]}
        for doc_id, toxic in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    shutil.copy(f"{tiny}/documents.parquet", tmp_path)
    scored = toxicity_scores(spark, tiny).collect()
    assert scored == toxicity_scores(spark, str(tmp_path)).collect()
    assert {row.doc_id: row.held_out for row in scored} == held_out
