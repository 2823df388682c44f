"""Tests that a failed pipeline resumes from its checkpoints and never reuses stale ones."""

import pytest
from pyspark.sql.functions import concat, lit, raise_error

import corpus_pipeline
from tests.llm.corpora import documents
from tests.support.inspection import tuples


@pytest.fixture
def data(spark, tmp_path) -> str:
    for table in ("documents", "benchmark"):
        documents(spark, [(1, "x")], 1).write.parquet(
            f"{tmp_path}/data/{table}.parquet"
        )
    return f"{tmp_path}/data"


@pytest.fixture
def run(spark, data, output, monkeypatch):
    """Run stub stages that append their names to each text; return the texts and executed stages."""

    def run_stages(stage_names: str, failing_stage: str = ""):
        executed_stages = []

        def make_stage(name: str):
            def stage(spark, docs, sf_dir):
                executed_stages.append(name)
                suffix = (
                    raise_error(lit("broke off"))
                    if name == failing_stage
                    else lit(name)
                )
                return docs.withColumn("text", concat("text", suffix.cast("string")))

            return stage

        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, make_stage(name)) for name in stage_names],
        )
        result = corpus_pipeline.run_resumable(spark, data, output)
        return [text for (text,) in tuples(result, "text")], "".join(executed_stages)

    return run_stages


def test_resume_skips_completed_stages(run):
    with pytest.raises(Exception, match="broke off"):
        run("abc", failing_stage="b")
    assert run("abc") == (["xabc"], "bc")
    assert run("abc") == (["xabc"], "")


def test_stage_reruns_when_upstream_stage_changes(run):
    run("abc")
    assert run("ac") == (["xac"], "c")


@pytest.mark.parametrize(
    "table, texts", [("documents", ["xab", "yab"]), ("benchmark", ["xab"])]
)
def test_all_stages_rerun_when_input_changes(spark, run, data, table, texts):
    run("ab")
    documents(spark, [(2, "y")], 1).write.parquet(f"{data}/{table}.parquet", "append")
    assert run("ab") == (texts, "ab")
