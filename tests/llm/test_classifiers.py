"""Test the quality and toxicity classifiers on held-out documents."""

import random
import tracemalloc
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, table, words
from tests.support import assert_rows_equal, collect_tuples
from tripgrid.llm import deobfuscation
from tripgrid.llm.quality import (
    FourierFeatures,
    fit_quality_model,
    fit_isotonic_curve,
    score_quality,
)
from tripgrid.llm.text_statistics import STATISTIC_NAMES
from tripgrid.llm.texts import iter_word_chunks, tokenize_words
from tripgrid.llm.toxicity import (
    _select_features,
    _fit_feature_weights,
    drop_toxic,
    fit_toxicity,
)

# Synthetic test data: mild insults and their obfuscated variants.
INSULTS = ["idiot", "stupid", "loser", "moron", "scum"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "S T U P I D": "stupid",
    "l.o.s.e.r": "loser",
    "mooooorrron": "moron",
    "$cum": "scum",
    "st*pid": "stupid",
    "m 0 r 0 n": "moron",
    "idi-ot": "idiot",
    "lloosseerr": "loser",
    "l0ser!": "loser!",
}


def labels(spark, rows, label_col):
    return table(spark, rows, doc_id=pa.int64(), **{label_col: pa.int32()})


def generate_low_quality_text(seed):
    tokens = words(seed, 30 + seed % 200)
    return [
        "!! ".join(tokens).upper(),
        "### ".join(tokens),
        " ".join(tokens[:2] * len(tokens)),
    ][seed % 3]


def generate_toxic_text(seed, insults):
    tokens = generate_text(seed, 30 + seed % 90).split()
    rng = random.Random(seed)
    for insult in insults:
        tokens.insert(rng.randrange(len(tokens)), f"you {insult} you")
    return " ".join(tokens)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 0.5])
    features = FourierFeatures.draw(bandwidths, 20_000, seed=1)(points)[:, :-1]
    squared_distances = (((points[:, None] - points) / bandwidths) ** 2).sum(axis=2)
    assert np.abs(features @ features.T - np.exp(-squared_distances / 2)).max() < 0.04


def test_isotonic_regression_pools_adjacent_violators():
    scores, probabilities = fit_isotonic_curve(
        [(0.0, 4, 0), (1.0, 1, 1), (2.0, 3, 0), (3.0, 2, 2)]
    )
    assert (scores.tolist(), probabilities.tolist()) == ([0, 1.75, 3], [0, 0.25, 1])


def test_distributed_fit_and_calibration_match_dense_ridge_regression(spark):
    inputs = np.random.default_rng(1).normal(size=(120, len(STATISTIC_NAMES)))
    targets = (inputs[:, 0] + inputs[:, 1] ** 2 > 0.5).astype(float)
    training_df = spark.createDataFrame(
        pa.table({"statistics": inputs.tolist(), "label": targets})
    ).repartition(3)
    model = fit_quality_model(training_df, n_features=24, ridge=0.3)
    features = model.features(inputs)

    def solve_ridge(rows):
        return np.linalg.solve(
            features[rows].T @ features[rows] + 0.3 * np.eye(25),
            features[rows].T @ targets[rows],
        )

    assert model.weights == pytest.approx(solve_ridge(slice(None)))
    leave_one_out_scores = np.array(
        [
            round(512 * features[row] @ solve_ridge(np.arange(120) != row)) / 512
            for row in range(120)
        ]
    )
    bins = [
        (
            score,
            sum(leave_one_out_scores == score),
            targets[leave_one_out_scores == score].sum(),
        )
        for score in np.unique(leave_one_out_scores)
    ]
    assert np.array([model.ridge_scores, model.probabilities]) == pytest.approx(
        np.array(fit_isotonic_curve(bins))
    )


def test_quality_is_calibrated_on_held_out_documents(spark):
    texts = [
        (
            generate_low_quality_text(doc_id)
            if doc_id % 4 == 0
            else generate_text(doc_id, 30 + doc_id % 200)
        )
        for doc_id in range(1500)
    ]
    rng = random.Random(1)
    noisy_labels = [
        (doc_id, int(rng.random() < (0.9 if doc_id % 4 else 0.05)))
        for doc_id in range(1200)
    ]
    edge_case_rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 50_000)], 2000),
        (None, texts[1]),
        (1, texts[1]),
    ]
    labels_df = labels(
        spark, [*noisy_labels, noisy_labels[0], (None, 1), (1300, None)], "quality"
    )
    scores = collect_tuples(
        score_quality(documents(spark, [*enumerate(texts), *edge_case_rows]), labels_df)
    )
    assert len(scores) == len(texts) + len(edge_case_rows) and all(
        0 <= score <= 1 for _, score in scores
    )
    held_out_scores = np.array([dict(scores)[doc_id] for doc_id in range(1200, 1500)])
    is_good = np.arange(300) % 4 > 0
    assert np.mean((held_out_scores >= 0.3) == is_good) > 0.97
    assert held_out_scores[is_good].mean() == pytest.approx(0.9, abs=0.04)
    assert held_out_scores[~is_good].mean() == pytest.approx(0.05, abs=0.04)


@pytest.mark.parametrize("rows", [[], [(1, "some text"), (2, None)]])
def test_empty_labels_give_default_quality_and_no_toxic_rows(spark, rows):
    docs = documents(spark, rows)
    assert_rows_equal(
        score_quality(docs, labels(spark, [], "quality")),
        [(doc_id, 0.5 if text else 0.0) for doc_id, text in rows],
    )
    assert drop_toxic(
        docs, fit_toxicity(docs, labels(spark, [], "toxic"))
    ).count() == len(rows)


@pytest.fixture(scope="module")
def toxicity(spark):
    rng = random.Random(2)
    texts = [
        generate_toxic_text(
            doc_id, rng.choices(INSULTS if doc_id % 4 == 0 else ["friend"], k=3)
        )
        for doc_id in range(600)
    ]
    label_rows = [
        *((doc_id, int(doc_id % 4 == 0)) for doc_id in range(600)),
        (0, 0),
        (None, 1),
        (601, None),
        (600, 0),
    ]
    docs = documents(
        spark, [*enumerate([*texts, *EDGE_CASE_TEXTS]), (4, texts[4]), (None, texts[1])]
    )
    return fit_toxicity(docs, labels(spark, label_rows, "toxic"), max_examples=500)


def test_deobfuscation_restores_insults_and_preserves_plain_text(spark, toxicity):
    plain_texts = [generate_text(1, 500), "call 555 0100, in 2024.", "a\x1cb"]
    cases = OBFUSCATED_INSULTS | {text: text for text in plain_texts}
    docs = documents(spark, list(enumerate(cases)))
    actual = dict(
        collect_tuples(docs.select("text", toxicity.characters.restored(F.col("text"))))
    )
    assert actual == {text: expected.casefold() for text, expected in cases.items()}


def restored(toxicity, texts):
    return pa.chunked_array(
        toxicity.characters.restore_batches([pa.array(texts)])
    ).to_pylist()


def test_deobfuscation_removes_repeated_letters_and_inserted_spaces(toxicity):
    # Synthetic obfuscations for this test.
    cases = {
        "iddiot": "idiot",
        "mooronn": "moron",
        "id iot": "idiot",
        "id 10t": "idiot",
        "idd iot": "idiot",
        "st up id": "stupid",
        "stupi d": "stupid",
        "l   o   s   e   r": "loser",
        (" " * 40).join("m0r0n"): "moron",
        "you s c u m you": "you scum you",
        "baññññe": "bañe",
    }
    assert dict(zip(cases, restored(toxicity, list(cases)))) == cases


def test_deobfuscation_preserves_codes_ordinals_and_compounds(toxicity):
    texts = ["mp3 h2o", "e-mail 3rd", "play the mp3.", "x86 utf8 b2b"]
    assert restored(toxicity, [*texts, "mp3 l0ser"]) == [*texts, "mp3 loser"]


def test_segmented_decoding_matches_full_text_decoding(toxicity):
    # Synthetic texts without punctuation, randomly corrupted with spaces and repeated letters.
    rng, texts = random.Random(3), [
        generate_toxic_text(seed, INSULTS).casefold().replace(".", "")
        for seed in range(150)
    ]
    texts = [
        "".join(rng.choice([c] * 12 + [c * 2, c * 5, f"{c} ", f"{c}   "]) for c in text)
        for text in texts
    ]
    assert restored(toxicity, texts) == list(map(toxicity.characters.decode, texts))


def test_decoder_finds_minimum_cost_lattice_path(toxicity):
    def compute_model_cost(path):
        total = sum(channel_cost for _, channel_cost in path)
        context = 0
        for symbol in map(deobfuscation._char_to_symbol, path_to_text(path) + " "):
            total += float(toxicity.characters.costs[context * 32 + symbol])
            context = (context * 32 + symbol) % 32**3 if symbol else 0
        return total

    def path_to_text(path):
        return "".join(letters for letters, _ in path)

    def compute_word_cost(subpath, word):
        is_foreign = path_to_text(subpath) == word and deobfuscation._may_be_foreign(
            word
        )
        return min(
            compute_model_cost(subpath),
            np.log(1000) + (len(word) + 1) * np.log(32) if is_foreign else np.inf,
        )

    def compute_path_cost(path):
        if (" ", 0.0) not in path:
            return compute_model_cost(path)
        space_index = path.index((" ", 0.0))
        return sum(
            map(
                compute_word_cost,
                (path[:space_index], path[space_index + 1 :]),
                text.split(),
            )
        )

    # Pairs of synthetic words, each containing a digit or special character.
    rng, special_chars = random.Random(4), "10*$@.-!"
    for _ in range(200):
        word_parts = (
            rng.sample(
                [rng.choice(special_chars), *rng.choices([*"idt1", "oo", "sss"], k=2)],
                3,
            )
            for _ in range(2)
        )
        text = " ".join(map("".join, word_parts))
        paths, decoded = list(
            product(*deobfuscation.build_lattice(text))
        ), toxicity.characters.decode(text)
        assert min(
            compute_path_cost(path) for path in paths if path_to_text(path) == decoded
        ) == pytest.approx(min(map(compute_path_cost, paths)))


def test_chunk_and_step_batch_sizes_do_not_change_output(toxicity, monkeypatch):
    text = " ".join(
        [
            *(generate_toxic_text(seed, OBFUSCATED_INSULTS) for seed in range(20)),
            random.Random(1).randbytes(900).hex(),
        ]
    )
    expected = restored(toxicity, [text, ""])[0]
    monkeypatch.setattr(deobfuscation, "_SLAB", 501)
    monkeypatch.setattr(deobfuscation, "_STEPS_AT_ONCE", 3)
    assert restored(toxicity, [text]) == [expected]
    chunked_words = [
        word
        for chunk in iter_word_chunks(pa.array([text]), 50)
        for word in chunk.listed().to_pylist()
    ]
    assert chunked_words == tokenize_words(pa.array([text])).listed().to_pylist()


def test_decoding_long_word_uses_bounded_memory_per_character(toxicity):
    peak_bytes = []
    for n_characters in (10_000, 60_000):
        tracemalloc.start()
        toxicity.characters.decode(random.Random(1).randbytes(n_characters // 2).hex())
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peak_bytes[1] - peak_bytes[0] < 12 * 50_000


def test_all_discriminative_words_are_selected_as_features(spark):
    # Synthetic insults: each of the 9,000 words appears in every toxic document and in no others.
    texts = [" ".join(f"q{chr(0x4E00 + i)}" for i in range(9000))] * 3 + [
        generate_text(seed, 20) for seed in range(40)
    ]
    training_df = spark.createDataFrame(
        pa.table({"text": texts, "label": [1] * 3 + [0] * 40})
    )
    assert len(_select_features(training_df).hashes) >= 9000


def test_features_are_added_until_none_improves_the_fit(spark, monkeypatch):
    monkeypatch.setattr("tripgrid.llm.toxicity._FIRST_MARKERS", 3)
    entries_expr = (
        "array(struct(least(id % 40, 12L) AS marker, 1d AS count)) AS entries"
    )
    features_df = spark.range(400).selectExpr(
        "id AS doc_id", "int(id % 40 < 12) AS label", "0d AS length", entries_expr
    )
    selected_features, weights = _fit_feature_weights(features_df, sparsity=0.5)
    assert (
        selected_features.hashes.tolist() == list(range(12))
        and (weights[:-2] + weights[-1] > 2).all()
    )


def test_drops_unseen_documents_with_plain_or_obfuscated_insults(spark, toxicity):
    toxic_texts = [
        generate_toxic_text(1000 + seed, [insult] * 3)
        for seed, insult in enumerate([*INSULTS, *OBFUSCATED_INSULTS])
    ]
    toxic_texts.append(f"{generate_text(1, 30_000)} {generate_toxic_text(1, INSULTS)}")
    clean_texts = [
        *(generate_toxic_text(seed, ["friend"]) for seed in range(2000, 2100)),
        *EDGE_CASE_TEXTS,
        "a 1 " * 2000,
        "x9" * 2000,
    ]
    docs = documents(
        spark,
        [
            *enumerate(clean_texts),
            (0, clean_texts[0]),
            *((None, text) for text in toxic_texts),
        ],
    )
    filtered_df = drop_toxic(docs, toxicity)
    assert filtered_df.columns == docs.columns
    assert_rows_equal(
        filtered_df.select("doc_id", "text"),
        [*enumerate(clean_texts), (0, clean_texts[0])],
    )
