from collections import Counter

import pytest

import corpus_pipeline
from starmart.llm.queries import read_table as read_frame
from starmart.runtime.scratch import materialize
from tests.llm.support import generate_text, with_extra_columns
from tests.support import read_table, rows

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark, medium_dir):
    toxic_ids = {
        row["doc_id"] for row in read_table(medium_dir, "labels") if row["toxic"]
    }
    toxic_texts = [
        d["text"]
        for d in read_table(medium_dir, "documents")
        if d["doc_id"] in toxic_ids
    ]
    long_text = generate_text(1, 20_000)
    passage = generate_text(2, 60)
    data = [
        (None, "no id at all", None, None, None),
        (1, None, "en", "web", None),
        (2, "", "en", "web", 0),
        (3, f"{long_text}\n{passage}", "en", "web", 7),
        (4, f"{long_text}\n{passage} again", "en", "web", 7),
        (5, " ".join(toxic_texts), "en", "web", 7),
        (6, passage, "en", "books", 7),
        *[(7, f"{generate_text(3, 200)} {passage}", "en", "books", 7)] * 2,
    ]
    docs = with_extra_columns(
        spark.createDataFrame(data, CORPUS_SCHEMA),
        "score",
        "row",
        "n_removed",
        "length",
    )
    stage_dfs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], medium_dir)))
    _, non_toxic_df, deduplicated_df, trimmed_df, mixed_df, packed_df = stage_dfs

    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])
    assert rows(non_toxic_df, "doc_id") == [(n,) for n in (None, 1, 2, 3, 4, 6, 7, 7)]
    assert rows(deduplicated_df, "doc_id") == [(n,) for n in (None, 1, 3, 6, 7)]
    assert rows(trimmed_df, "doc_id", "text", "n_chars", "n_removed") == [
        (None, "no id at all", None, "extra"),
        (1, None, None, "extra"),
        (3, f"{long_text}\n{passage}", 7, "extra"),
        (7, f"{generate_text(3, 200)} ", len(generate_text(3, 200)) + 1, "extra"),
    ]
    copies = Counter(rows(mixed_df, "doc_id"))
    assert (
        copies[None,] == copies[7,] == 2 and copies[3,] in (1, 2) and len(copies) == 3
    )
    assert Counter(rows(packed_df.filter("piece = 0"), "doc_id")) == copies


def test_every_stage_handles_empty_input(spark, small_dir):
    empty_df = read_frame(spark, small_dir, "documents").limit(0)
    assert all(
        stage(spark, empty_df, small_dir).isEmpty()
        for _, stage in corpus_pipeline.STAGES
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, small_dir, tmp_path, monkeypatch
):
    def fail(spark, docs, data_dir):
        return docs.selectExpr("string(raise_error('stopped on purpose')) AS text")

    def run_with_stages(stages):
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run_resumable(spark, small_dir, str(tmp_path))

    stages = corpus_pipeline.STAGES
    expected = rows(corpus_pipeline.run(spark, small_dir))
    failing_stages = [(name, fail) for name, _ in stages]
    with pytest.raises(Exception, match="stopped on purpose"):
        run_with_stages(stages[:2] + failing_stages[2:])
    assert rows(run_with_stages(failing_stages[:2] + stages[2:])) == expected


def test_pipeline_outputs_densely_packed_sequences(spark, small_dir):
    packed_df = corpus_pipeline.run(spark, small_dir)
    sequence_lengths = [
        n_tokens
        for _, n_tokens in packed_df.groupBy("sequence_id").sum("length").collect()
    ]
    assert (
        max(sequence_lengths) == 2048
        and len(sequence_lengths) <= sum(sequence_lengths) / 2048 + 2
    )
    assert packed_df.filter("length(token_ids) != 4 * length").isEmpty()
