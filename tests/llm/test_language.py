import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import run_sql
from tests.llm.corpora import (
    SYLLABLES,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from wickcast.llm.byte_network import MAX_KERNEL_WIDTH, ByteNetwork
from wickcast.llm.language import identify_language, train_language_model
from wickcast.llm.queries import predicted_languages

# Imbalanced classes: the first language has 100 times as many documents as each of the others.
LABELLED_ROWS = [(n, generate_text(40, n), "xa") for n in range(1_000)] + [
    (None, generate_text(40, n, lang), lang) for lang in ("xb", "xc") for n in range(10)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(1, None, "none"), (2, "123", "digits"), (3, "no language", None)]
    return train_language_model(
        make_documents_df(spark, LABELLED_ROWS + invalid_rows), 100, steps=150
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(rng.normal(size=shape) for shape in ((MAX_KERNEL_WIDTH, 256, 3), (3, 2), 2))
    )
    windows = rng.integers(0, 256, (5, 9), dtype=np.uint8)
    labels = rng.integers(2, size=5)

    def loss(net):
        return -np.log(net.classifier()(windows)[np.arange(5), labels]).mean()

    for name, gradient in network.gradients(windows, labels)._asdict().items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        perturbed = network._replace(**{name: getattr(network, name) + step})
        assert loss(perturbed) - loss(network) == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_held_out_accuracy(spark, data_dir):
    labels = run_sql(data_dir, "SELECT doc_id, lang FROM documents").to_pandas()
    predictions = predicted_languages(spark, data_dir).toPandas().merge(labels)
    assert list(predictions.held_out) == [
        zlib.crc32(b"%d" % n) % 3 == 1 for n in predictions.doc_id
    ]
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() > 0.98
    assert len(predictions) == len(labels) and predictions.score.between(0, 1).all()


def test_learns_rare_languages_from_small_sample(spark, model):
    test_rows = [
        (n, generate_text(12, -n, lang), lang)
        for lang in SYLLABLES
        for n in range(1, 30)
    ]
    assert model.languages == tuple(SYLLABLES)
    assert (
        identify_language(make_documents_df(spark, test_rows), model)
        .where("lang != lang_pred")
        .isEmpty()
    )


def test_training_does_not_depend_on_partitioning(spark):
    docs = make_documents_df(spark, LABELLED_ROWS)
    baseline, repartitioned = (
        train_language_model(df, 50, steps=3) for df in (docs, docs.repartition(3))
    )
    np.testing.assert_array_equal(
        baseline.network.filters, repartitioned.network.filters
    )


def test_edge_cases_and_conflicting_columns(spark, model):
    mixed_text = f"{generate_text(2_000, 0)} {generate_text(150_000, 0, 'xb')}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 – !"),
        (None, "кажны"),
        (None, "кажны"),
        (4, mixed_text),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows)).withColumn(
        "score", F.lit("old")
    )
    predictions = identify_language(docs, model).collect()
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "xc",
        "xc",
        "xb",
    ]
    assert [row.score for row in predictions[:4]] == [0, 0, 0, predictions[4].score]
    assert_conflicting_columns_preserved(predictions)


def test_empty_inputs(spark, model):
    assert identify_language(make_documents_df(spark, []), model).collect() == []
    untrained = train_language_model(make_documents_df(spark, []))
    assert identify_language(make_documents_df(spark, [(1, "a")]), untrained).first()[
        -2:
    ] == ("und", 0)
