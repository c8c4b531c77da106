"""Toxicity classification using multiple-instance learning.

A document is a bag of sentences, and is toxic if any sentence is. A logistic model scores each
sentence from its cues (word and prefix features), and noisy-OR combines the scores:
``1 - (1 - p1) * (1 - p2) * ...``. Training uses only document labels, but the fitted model identifies
the toxic sentences, and a single insult in a long text is not diluted by the rest.

Spark selects the cues and reduces each training document to the few sentences that contain one. Only
these reduced bags, of bounded size, are collected for fitting. Near-duplicate bags add no evidence
and are dropped: counting many copies of a toxic text would turn all of its words into cues.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    sqrt,
    struct,
    xxhash64,
)

from bankspark.llm.arrays import to_list_array, run_start_mask, to_struct_list_array
from bankspark.llm.frames import (
    broadcast_if_small,
    cast_id,
    map_chunks,
    stored,
    text_of,
)
from bankspark.llm.words import Words, alphanumeric, hash_strings, not_blank
from bankspark.sources.scratch import short_lived_intermediates

TOXICITY_THRESHOLD = 0.7

# Word prefixes of these lengths are also cues, so that unseen inflections are recognised.
STEM_LENGTHS = (4, 5)

# The toxic rate of documents containing a cue must exceed the base rate by this fraction of (1 - base rate).
MIN_LIFT = 0.2

# Initial value and lower bound of the bias, and therefore of every sentence's logit.
LOWEST_BIAS = -14.0

STEPS, LEARNING_RATE, PENALTY = 400, 0.2, 0.03


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence's logit is ``bias`` plus the weight of each cue in it. Stems end in ``*``."""

    weights: dict[str, float]
    bias: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 100_000,
    max_cue_uses: int = 2_000_000,
) -> ToxicityModel:
    """Fit a model on ``doc_id, text`` rows and ``doc_id, toxic`` labels of 0 or 1.

    Up to ``max_documents`` whole documents are sampled by id hash, and every cue they support is kept.
    If the sample has more than ``max_cue_uses`` cue occurrences, it is downsampled before fitting the weights.
    Duplicate rows and texts count once, as do near-duplicates that share most of their sentences.
    Label rows containing nulls are ignored, and a document with conflicting labels is toxic. Unless
    both classes are present, the model has no cues and scores every text near 0.
    """
    with short_lived_intermediates():
        sample = stored(_sample_labels(labels, docs, max_documents))
        examples = docs.select(cast_id(), text_of()).join(
            broadcast_if_small(sample, sample.count()), "doc_id"
        )
        examples = stored(examples.withColumn("example", monotonically_increasing_id()))
        deduplicated = stored(_deduplicate_examples(examples))
        n_examples, base_rate = deduplicated.agg(count("*"), avg("toxic")).first()
        examples = examples.join(
            broadcast_if_small(deduplicated, n_examples), "example", "semi"
        )
        cues = (
            _select_cues(examples, base_rate) if base_rate not in (None, 0, 1) else []
        )
        if not cues:
            return ToxicityModel({}, LOWEST_BIAS)
        bag_schema = (
            "sentences bigint, uses array<struct<sentence: bigint, cue: bigint>>"
        )
        bags = stored(
            map_chunks(
                examples,
                partial(_reduce_to_bags, cues=cues),
                bag_schema,
                keep=["doc_id", "toxic"],
            )
        )
        downsample_factor = math.ceil(
            bags.agg(F.sum(size("uses") + 1)).first()[0] / max_cue_uses
        )
        bags = (
            bags.filter(pmod(F.hash("*"), lit(downsample_factor)) == 0)
            .toArrow()
            .sort_by("doc_id")
        )
    weights, bias = _fit_noisy_or(bags, len(cues))
    return ToxicityModel(
        {cue: weight for cue, weight in zip(cues, weights.tolist()) if weight > 0}, bias
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Score ``doc_id, text`` rows, returning ``doc_id, score, toxic, sentences`` for each, including duplicates.

    ``sentences`` lists ``start, end, score`` (code point offsets, end exclusive) for every sentence that
    scores above 0.5, and always for a toxic document's highest-scoring sentence. A sentence ends
    at a line break, or at ``.``, ``!`` or ``?`` followed by whitespace. Null texts and texts with no words score 0.
    Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    score_schema = "score double, toxic boolean, sentences array<struct<start: bigint, end: bigint, score: double>>"
    score_fn = partial(_score_chunk, model=model, threshold=threshold)
    return map_chunks(
        docs.select(cast_id(), text_of()), score_fn, score_schema, keep=["doc_id"]
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Drop the rows that ``score_toxicity`` classifies as toxic, preserving all columns. Requires no shuffle."""
    df = docs.select(struct("*").alias("row"), text_of())
    scored_df = map_chunks(
        df,
        partial(_score_chunk, model=model, threshold=threshold),
        "toxic boolean",
        keep=["row"],
    )
    return scored_df.filter(~col("toxic")).select("row.*")


def _sample_labels(labels: DataFrame, docs: DataFrame, sample_size: int) -> DataFrame:
    valid_labels = labels.select(
        cast_id(), (col("toxic").cast("int") > 0).cast("int").alias("toxic")
    ).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    matched_labels = valid_labels.join(
        docs.select(cast_id()).distinct(), "doc_id", "semi"
    )
    return matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(sample_size)


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Return ``example, toxic`` for examples where at least half the sentences are first occurrences for that label."""
    bags = map_chunks(
        examples,
        _hash_sentences,
        "sentences array<bigint>",
        keep=["example", "doc_id", "toxic"],
    )
    bag = struct(
        "doc_id", F.hash("sentences"), "example", size("sentences").alias("size")
    ).alias("bag")
    instances = bags.select(bag, "toxic", "sentences").select(
        "bag", "toxic", explode("sentences").alias("sentence")
    )
    first_occurrences = instances.groupBy("toxic", "sentence").agg(
        F.min("bag").alias("bag")
    )
    new_sentence_counts = first_occurrences.groupBy(
        "bag.example", "bag.size", "toxic"
    ).count()
    return new_sentence_counts.filter(2 * col("count") >= col("size")).select(
        "example", "toxic"
    )


def _select_cues(examples: DataFrame, base_rate: float) -> list[str]:
    """Return all cues whose documents have a toxic rate significantly above the base rate."""
    cue_stats = map_chunks(
        examples, _count_cues, "cue string, documents double, toxic double"
    )
    cue_stats = cue_stats.groupBy("cue").agg(
        _wilson_lower_bound(F.sum("toxic"), F.sum("documents")).alias("rate")
    )
    selected = cue_stats.filter(col("rate") > base_rate + MIN_LIFT * (1 - base_rate))
    return sorted(cue for (cue,) in selected.select("cue").collect())


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval with z = 2."""
    return (successes + 2 - 2 * sqrt(successes * (trials - successes) / trials + 1)) / (
        trials + 4
    )


def _cue_forms(words: Words) -> list[pa.Array]:
    lowercase = pc.utf8_lower(words.vocabulary)
    stems = (pc.utf8_slice_codeunits(lowercase, 0, length) for length in STEM_LENGTHS)
    return [
        lowercase,
        *(
            pc.utf8_rpad(stem, length + 1, "*")
            for stem, length in zip(stems, STEM_LENGTHS)
        ),
    ]


def _count_cues(chunk: pa.RecordBatch) -> dict:
    words = Words.of(chunk["text"], alphanumeric)
    toxic = chunk["toxic"].to_numpy()
    occurrences = [words.uses(forms) for forms in _cue_forms(words)]
    return {
        "cue": pa.concat_arrays([cues for cues, _, _ in occurrences]),
        "documents": np.concatenate(
            [np.bincount(cue_idx) for _, _, cue_idx in occurrences]
        ),
        "toxic": np.concatenate(
            [
                np.bincount(cue_idx, toxic[text_idx])
                for _, text_idx, cue_idx in occurrences
            ]
        ),
    }


def _sentence_starts(words: Words) -> np.ndarray:
    """Return the index of the first word of each sentence."""
    data = words.data
    punctuation = np.flatnonzero(
        (data[:-1] == ord(".")) | (data[:-1] == ord("!")) | (data[:-1] == ord("?"))
    )
    boundaries = np.concatenate(
        [
            punctuation[~not_blank(data[punctuation + 1])],
            np.flatnonzero(data == ord("\n")),
            words.offsets,
        ]
    )
    is_sentence_start = np.zeros(len(words.starts) + 1, bool)
    is_sentence_start[np.searchsorted(words.starts, boundaries)] = True
    return np.flatnonzero(is_sentence_start[:-1])


def _hash_sentences(chunk: pa.RecordBatch) -> dict:
    """Return each text's distinct sentence hashes. The hash ignores case and word order."""
    words = Words.of(chunk["text"], alphanumeric)
    first_words = _sentence_starts(words)
    hashes = np.add.reduceat(
        hash_strings(pc.utf8_lower(words.vocabulary))[words.codes], first_words
    ).view(np.int64)
    text_idx = words.texts[first_words]
    hashes = hashes[np.lexsort((hashes, text_idx))]
    is_first = run_start_mask(text_idx, hashes)
    return {
        "sentences": to_list_array(
            hashes[is_first],
            np.searchsorted(text_idx[is_first], np.arange(len(chunk) + 1)),
        )
    }


def _find_cue_occurrences(
    words: Words, first_words: np.ndarray, cues: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sentence index and cue index of every cue occurrence, in word order."""
    cue_array = pa.array(cues, pa.string())
    vocab_to_cues = np.stack(
        [
            pc.index_in(forms, cue_array).fill_null(-1).to_numpy()
            for forms in _cue_forms(words)
        ],
        1,
    )
    word_idx = np.flatnonzero((vocab_to_cues >= 0).any(axis=1)[words.codes])
    cue_idx = vocab_to_cues[words.codes[word_idx]]
    sentence_idx = np.searchsorted(first_words, word_idx, side="right") - 1
    return np.repeat(sentence_idx, (cue_idx >= 0).sum(axis=1)), cue_idx[cue_idx >= 0]


def _reduce_to_bags(chunk: pa.RecordBatch, cues: list[str]) -> dict:
    words = Words.of(chunk["text"], alphanumeric)
    first_words = _sentence_starts(words)
    sentence_idx, cue_idx = _find_cue_occurrences(words, first_words, cues)
    text_idx = words.texts[first_words[sentence_idx]]
    sentence_offsets = np.searchsorted(first_words, words.bounds)
    occurrences = to_struct_list_array(
        text_idx,
        len(chunk),
        sentence=sentence_idx - sentence_offsets[text_idx],
        cue=cue_idx,
    )
    return {"sentences": np.diff(sentence_offsets), "uses": occurrences}


def _make_loss_gradient(bags: pa.Table) -> Callable[[np.ndarray], np.ndarray]:
    """Build the gradient of the negative log-likelihood plus L2 weight penalty, with respect to weights and bias."""
    toxic = bags["toxic"].to_numpy()
    occurrences = bags["uses"].combine_chunks()
    sentence_idx, cue_idx = (
        field.to_numpy() for field in occurrences.flatten().flatten()
    )
    bag_idx = occurrences.value_parent_indices().to_numpy()
    is_sentence_start = run_start_mask(bag_idx, sentence_idx)
    sentence_idx, bag_idx = np.cumsum(is_sentence_start) - 1, bag_idx[is_sentence_start]
    n_without_cues = bags["sentences"].to_numpy() - np.bincount(
        bag_idx, minlength=len(bags)
    )

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        weights, bias = params[:-1], params[-1]
        hazards = np.logaddexp(0, bias + np.bincount(sentence_idx, weights[cue_idx]))
        baseline_hazard = np.logaddexp(0, bias)
        scores = -np.expm1(
            -np.bincount(bag_idx, hazards, len(bags)) - n_without_cues * baseline_hazard
        )
        bag_grad = 1 - toxic / np.maximum(scores, 1e-12)
        sentence_grad = -np.expm1(-hazards) * bag_grad[bag_idx]
        bias_grad = sentence_grad.sum() - np.expm1(-baseline_hazard) * (
            n_without_cues @ bag_grad
        )
        return np.append(
            np.bincount(cue_idx, sentence_grad[sentence_idx], len(weights))
            + PENALTY * weights,
            bias_grad,
        )

    return compute_gradient


def _fit_noisy_or(bags: pa.Table, n_cues: int) -> tuple[np.ndarray, float]:
    """Maximise the likelihood of the bag labels using Adam, with regularised, non-negative cue weights."""
    lower_bounds = np.append(np.zeros(n_cues), LOWEST_BIAS)
    gradient_fn = _make_loss_gradient(bags)
    params = lower_bounds.copy()
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, STEPS + 1):
        gradient = gradient_fn(params)
        # Sharing one step size across cues lets frequent cues explain a label before rare ones can.
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.9 * second_moment + 0.1 * np.max(gradient**2)
        params = np.maximum(
            lower_bounds,
            params
            - LEARNING_RATE
            * (1 - step / STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-12),
        )
    return params[:-1], float(params[-1])


def _score_chunk(chunk: pa.RecordBatch, model: ToxicityModel, threshold: float) -> dict:
    words = Words.of(chunk["text"], alphanumeric)
    first_words = _sentence_starts(words)
    sentence_idx, cue_idx = _find_cue_occurrences(
        words, first_words, list(model.weights)
    )
    weights = np.fromiter(model.weights.values(), float)
    # Working with hazards, -log(1 - p), turns noisy-OR into a sum.
    hazards = np.logaddexp(
        0, model.bias + np.bincount(sentence_idx, weights[cue_idx], len(first_words))
    )
    text_idx = words.texts[first_words]
    scores = np.abs(np.expm1(-np.bincount(text_idx, hazards, len(chunk))))
    toxic = scores >= threshold

    max_hazards = np.zeros(len(chunk))
    np.maximum.at(max_hazards, text_idx, hazards)
    is_flagged = (hazards > math.log(2)) | (
        toxic[text_idx] & (hazards == max_hazards[text_idx])
    )
    last_words = np.append(first_words, len(words.starts))[1:] - 1
    sentences = to_struct_list_array(
        text_idx[is_flagged],
        len(chunk),
        start=words.code_points(
            text_idx[is_flagged], words.starts[first_words[is_flagged]]
        ),
        end=words.code_points(text_idx[is_flagged], words.ends[last_words[is_flagged]]),
        score=-np.expm1(-hazards[is_flagged]),
    )
    return {"score": scores, "toxic": toxic, "sentences": sentences}
