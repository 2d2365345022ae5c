"""Per-stage and end-to-end tests for the corpus pipeline."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from staffgauge.llm import jobs
from staffgauge.llm.decontamination import find_contamination
from staffgauge.llm.secret_scan import find_secrets
from staffgauge.llm.tables import read_corpus_table
from tests.llm.corpus import index_by_id, generate_words
from tests.support import frame, read_sample_table, tuples

SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, n_chars BIGINT, score STRING, spans INT"
)


def test_applies_all_stages_and_reuses_outputs_on_rerun(spark, data_dir, tmp_path):
    result = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    raw = read_corpus_table(spark, data_dir, "documents")
    filtered, deduped, decontaminated, redacted, _ = map(
        spark.read.parquet, sorted(map(str, tmp_path.glob("*/*")))
    )
    assert all(
        df.dtypes == raw.dtypes for df in (filtered, deduped, decontaminated, redacted)
    )

    retained = index_by_id(filtered)
    labels = read_sample_table(data_dir, "labels").to_pylist()
    assert sum(
        (row["doc_id"] in retained) == row["quality"] for row in labels
    ) > 0.95 * len(labels)
    assert (
        filtered.count() > deduped.count() == deduped.select("text").distinct().count()
    )

    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    uncontaminated = (
        find_contamination(deduped, benchmark).filter("n_hit = 0").select(raw.columns)
    )
    assert (
        uncontaminated.count() < deduped.count()
        and uncontaminated.exceptAll(decontaminated).isEmpty()
    )
    assert find_contamination(decontaminated, benchmark).filter("n_hit > 0").isEmpty()

    assert not find_secrets(decontaminated).filter("size(secrets) > 0").isEmpty()
    assert (
        find_secrets(redacted)
        .filter("size(secrets) > 0 OR n_chars != length(text)")
        .isEmpty()
    )
    assert index_by_id(result).keys() == index_by_id(decontaminated).keys()

    assert (
        corpus_pipeline.run(spark, data_dir, str(tmp_path)).inputFiles()
        == result.inputFiles()
    )


def test_input_change_reruns_only_downstream_stages(spark, tmp_path, monkeypatch):
    def run_pipeline(**tables):
        for name, columns in tables.items():
            pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
        existing_outputs = set(tmp_path.glob("out/*/*"))
        docs_by_id = index_by_id(
            corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
        )
        return len(set(tmp_path.glob("out/*/*")) - existing_outputs), sorted(docs_by_id)

    texts = {"doc_id": [1, 2], "text": ["one", "two"]}
    labels = {"doc_id": [99], "quality": [1]}
    items = {"item_id": [1], "text": ["two"]}
    assert run_pipeline(documents=texts, labels=labels, benchmark=items) == (5, [1])
    assert run_pipeline() == (0, [1])
    assert run_pipeline(benchmark={**items, "text": ["one"]}) == (3, [2])
    assert run_pipeline(documents={**texts, "doc_id": [3, 4]}) == (5, [4])
    assert run_pipeline(labels={**labels, "doc_id": [98]}) == (5, [4])
    monkeypatch.setattr(jobs, "TOKENIZER", "byte_bpe_50k.json")
    assert run_pipeline() == (1, [4])


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, tmp_path, name, stage):
    pq.write_table(
        pa.table({"doc_id": [99], "quality": [0]}), tmp_path / "labels.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": ["leak"]}), tmp_path / "benchmark.parquet"
    )
    rows = [
        (None,) * 6,
        (1, "", "en", 0, "a", 1),
        (2, "so " * 400_000, None, None, "b", 2),
    ]
    rows += [(3, "twice", "de", 5, "c", 3)] * 2
    actual = tuples(stage(spark, frame(spark, SCHEMA, rows), str(tmp_path)))
    if stage is corpus_pipeline.encode:
        assert [row[2] for row in actual] == [0, 0, 400_000, 1, 1]
    else:
        assert actual == (rows[:-1] if stage is corpus_pipeline.deduplicate else rows)
    assert stage(spark, frame(spark, SCHEMA, []), str(tmp_path)).collect() == []


def test_fitted_quality_model_filters_edge_case_rows(spark, tmp_path):
    high_quality = [" ".join(generate_words(80, seed, 300)) for seed in range(100)]
    low_quality = [None, "", *("$$ " * size for size in range(1, 99))]
    labels = pa.table({"doc_id": range(200), "quality": [1] * 100 + [0] * 100})
    pq.write_table(labels, tmp_path / "labels.parquet")
    texts = [
        *enumerate(high_quality + low_quality),
        (0, high_quality[0]),
        (None, high_quality[1]),
        (500, "$$ " * 400_000),
    ]
    rows = [(doc_id, text, None, None, "mine", 7) for doc_id, text in texts]
    filtered = corpus_pipeline.filter_quality(
        spark, frame(spark, SCHEMA, rows), str(tmp_path)
    )
    assert tuples(filtered) == [rows[-2], rows[0], *rows[:100]]
