"""Test the physical plan properties that determine performance at scale."""

import pytest

import corpus_pipeline
from settlewatch.llm.queries import read_table, url_verdicts
from tests.llm.corpus import generate_text, make_document_rows, write_corpus


@pytest.fixture
def session(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize(("name", "step"), corpus_pipeline.STAGES)
def test_only_near_dedup_stage_shuffles_text(session, tmp_path, capsys, name, step):
    corpus_dir = write_corpus(
        tmp_path,
        documents=make_document_rows([generate_text("north", 20, 0)], lang="north"),
    )
    step(session, read_table(session, corpus_dir, "documents"), corpus_dir).explain(
        "formatted"
    )
    shuffles = [
        node for node in capsys.readouterr().out.split("\n\n") if ") Exchange\n" in node
    ]
    assert sum("text#" in node or "original#" in node for node in shuffles) == (
        name == "simhash_near_dedup"
    )


def test_url_filter_stays_in_jvm_and_prunes_html_column(session, data_dir, capsys):
    url_verdicts(session, data_dir).explain()
    plan = capsys.readouterr().out
    assert not any(
        keyword in plan
        for keyword in ("Python", "Arrow", "NestedLoop", "Cartesian", "html")
    )
