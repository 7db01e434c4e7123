"""Test that raking matches the target marginals and sampling follows the fitted probabilities."""

import pytest

from reprobe.llm import mixing, queries
from reprobe.llm.mixing import TemperatureTarget
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_edge_case_documents, words
from tests.support import collect_records, collect_sorted_rows


@pytest.fixture(scope="module")
def docs(spark):
    """Return mostly web documents, with language and topic correlated with source."""
    return spark.range(30_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 10 < 7 THEN 'web' WHEN id % 10 < 9 THEN 'books' END AS source",
        "if(id % 7 < if(source = 'web', 5, 3), 'en', 'de') AS lang",
        "int(id % 11 < if(lang = 'en', 3, 6)) AS topic",
        "10 + id % 13 * if(source = 'books', 5, 1) AS n_tokens",
    )


def test_mix_matches_all_three_target_marginals(docs):
    targets = {
        "source": {"web": 0.5, "books": 0.4, None: 0.1},
        "lang": {"en": 0.5, "de": 0.5},
        "topic": {0: 0.7, 1: 0.3},
    }
    mixed = mixing.mix(docs, targets, token_share=0.25)
    for dimension, shares in targets.items():
        achieved = collect_records(mixing.achieved_shares(mixed, dimension))
        assert {row.value: row.expected for row in achieved} == pytest.approx(
            shares, abs=1e-4
        )
        assert {row.value: row.drawn for row in achieved} == pytest.approx(
            shares, abs=0.02
        )
    token_share = mixed.selectExpr(
        "sum(n_tokens * probability) / sum(n_tokens)"
    ).first()[0]
    assert token_share == pytest.approx(0.25)


def test_rare_value_is_fully_sampled_and_unlisted_value_is_excluded(docs):
    cells = mixing.rake(docs, {"source": {None: 1, "web": 1, "absent": 5}})
    probs = {row.cell["source"]: row.probability for row in collect_records(cells)}
    assert (probs[None], probs["books"]) == (1, 0)
    assert 0 < probs["web"] < 1


def test_sample_depends_on_seed_but_not_on_partitioning(docs):
    def sample_doc_ids(df, seed):
        mixed = mixing.mix(
            df, {"lang": TemperatureTarget(1)}, token_share=0.02, seed=seed
        )
        return collect_sorted_rows(mixed.filter("sampled"), "doc_id")

    assert (
        sample_doc_ids(docs.repartition(5), 0)
        == sample_doc_ids(docs, 0)
        != sample_doc_ids(docs, 1)
    )


def test_raking_warns_when_not_converged(docs):
    with pytest.warns(UserWarning, match="has not settled"):
        mixing.rake(docs, queries.MIX_TARGETS, max_sweeps=1)


def test_assigns_probabilities_to_edge_case_rows_without_python_udfs(spark, capsys):
    mixed = mixing.mix(
        mixing.with_token_count_and_topic(make_edge_case_documents(spark)),
        queries.MIX_TARGETS,
    )
    rows = collect_records(
        mixed.select("doc_id", "text", "n_tokens", "probability", "sampled")
    )
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(row.n_tokens == len(words(row.text)) for row in rows)
    assert all(
        0 < row.probability <= 1 if row.n_tokens else not row.sampled for row in rows
    )
    mixed.explain()
    assert "Python" not in capsys.readouterr().out


def test_empty_input_returns_no_rows(spark):
    assert mixing.mix(
        mixing.with_token_count_and_topic(documents(spark, [])), queries.MIX_TARGETS
    ).isEmpty()


def test_query_samples_half_of_the_tokens(spark, data_root):
    rows = collect_records(queries.source_mix(spark, f"{data_root}/sf0.01"))
    expected_tokens = sum(row.n_tokens * row.probability for row in rows)
    assert expected_tokens == pytest.approx(
        sum(row.n_tokens for row in rows) / 2, rel=0.01
    )


def test_distributed_raking_matches_single_task_without_window_functions(
    spark, monkeypatch
):
    columns = ("nullif(id % 30, 0) AS source", "if(id % 7 = 0, 'de', 'en') AS lang")
    docs = spark.range(600).selectExpr(*columns, "1 + id % 30 AS n_tokens")
    targets = {"source": mixing.TemperatureTarget(0.5), "lang": {"de": 1, "en": 4}}

    def fit_probabilities():
        return dict(
            mixing.rake(docs, targets, 0.1).select("cell", "probability").collect()
        )

    expected = fit_probabilities()
    monkeypatch.setattr(mixing, "_CELLS_PER_TASK", 25)
    monkeypatch.delattr(mixing, "Window")
    assert len(expected) == 60
    assert fit_probabilities() == pytest.approx(expected, rel=1e-9)
