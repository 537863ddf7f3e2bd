from collections import Counter

import corpus_pipeline
from fxspark import session
from fxspark.llm.runtime import checkpoint_to_storage
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    make_docs_df,
    generate_prose,
    make_dirty_docs_df,
)
from tests.llm.test_quality import LABELS_SCHEMA, make_labelled_texts


def write_auxiliary_tables(spark, data_dir, question):
    labels_df = spark.createDataFrame(
        [(n, int(n % 5 != 0)) for n in range(240)], LABELS_SCHEMA
    )
    labels_df.coalesce(1).write.parquet(f"{data_dir}/labels.parquet")
    benchmark_df = spark.createDataFrame([(1, question)], "item_id bigint, text string")
    benchmark_df.coalesce(1).write.parquet(f"{data_dir}/benchmark.parquet")


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    texts, question, passage = (
        make_labelled_texts(),
        generate_prose(-1001, 30),
        generate_prose(-1002, 60),
    )
    texts |= {
        301: texts[6],
        302: apply_random_edits(texts[6], 0, 2),
        303: f"{generate_prose(303, 150)} {question}",
    }
    texts |= {n: f"{generate_prose(n, 150)} {passage}" for n in (304, 305)}
    texts |= dict(enumerate(EDGE_CASE_TEXTS, 2000))
    write_auxiliary_tables(spark, tmp_path, question)
    docs_df, stage_outputs = make_dirty_docs_df(spark, texts), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, checkpoint_to_storage(
            stage(spark, docs_df, str(tmp_path))
        )
        assert docs_df.dtypes == input_df.dtypes
        stage_outputs.append(
            {
                n: text
                for n, text in docs_df.select("doc_id", "text").collect()
                if n and n < 2000
            }
        )

    clean_texts = {
        n: text for n, text in texts.items() if n < 2000 and (n % 5 or n > 300)
    }
    assert stage_outputs[0] == clean_texts
    assert set(stage_outputs[0]) - set(stage_outputs[1]) == {301, 302}
    assert stage_outputs[2] == stage_outputs[1] | {305: f"{generate_prose(305, 150)} "}
    assert set(stage_outputs[2]) - set(stage_outputs[3]) == {303}
    token_rows = corpus_pipeline.tokenize(spark, docs_df, str(tmp_path)).collect()
    assert len(token_rows) == docs_df.count()
    assert all(row.round_trips for row in token_rows)


def test_each_stage_handles_null_empty_long_and_duplicate_rows(spark, tmp_path):
    long_text = generate_prose(-7, 60_000)
    question = generate_prose(-8, 30)
    edge_cases = {
        1000: None,
        1001: "",
        1002: long_text,
        1003: f"{long_text} {question}",
    }
    write_auxiliary_tables(spark, tmp_path, question)

    def run_stage(stage, texts):
        output_df = stage(spark, make_dirty_docs_df(spark, texts), str(tmp_path))
        assert set(output_df.select(*CONFLICTING_COLUMNS).distinct().first()) == {
            "extra"
        }
        return Counter(
            map(
                tuple,
                output_df.filter("ifnull(doc_id >= 1000, true)")[
                    "doc_id", "text"
                ].collect(),
            )
        )

    filtered_counts = run_stage(
        corpus_pipeline.filter_by_quality, edge_cases | make_labelled_texts()
    )
    assert filtered_counts[1000, None] == filtered_counts[1001, ""]
    assert filtered_counts[1002, long_text] == 2 * filtered_counts[None, long_text]
    expected = Counter([(1000, None), (1001, ""), (1002, long_text)])
    assert run_stage(corpus_pipeline.keep_one_near_duplicate, edge_cases) == expected
    assert run_stage(corpus_pipeline.remove_repeats, edge_cases) == expected + Counter(
        [(1003, question)]
    )
    assert run_stage(corpus_pipeline.remove_benchmark_leaks, edge_cases) == expected
    tokens_df = corpus_pipeline.tokenize(
        spark, make_dirty_docs_df(spark, edge_cases), str(tmp_path)
    )
    assert Counter(
        map(tuple, tokens_df.selectExpr("n_tokens = 0", "round_trips").collect())
    ) == {(True, True): 2, (False, True): 5}


def test_run_keeps_input_and_tokens_and_removes_intermediate_tables(
    spark, monkeypatch, tmp_path
):
    texts = make_labelled_texts()
    write_auxiliary_tables(spark, tmp_path, "a question")
    make_docs_df(spark, texts | {301: texts[6]}).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    monkeypatch.setattr(session, "shared_folder", lambda _: str(tmp_path / "shared"))
    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    assert {row.doc_id for row in tokens_df.collect()} == {n for n in texts if n % 5}
    assert len(list((tmp_path / "shared").iterdir())) == 1
    assert spark.read.parquet(f"{tmp_path}/documents.parquet").count() == len(texts) + 1


def test_empty_corpus(spark, tmp_path):
    write_auxiliary_tables(spark, tmp_path, "a question")
    make_docs_df(spark, {}).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
