"""End-to-end tests that each corpus pipeline stage drops only the documents it targets."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from corpus_pipeline import STAGES, run
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_unchanged,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_records

# A synthetic benchmark question.
QUESTION = generate_text(999, 14)


def write_corpus_tables(docs_df, directory, items) -> str:
    docs_df.write.parquet(str(directory / "documents.parquet"))
    schema = pa.schema({"item_id": pa.int64(), "text": pa.string()})
    pq.write_table(pa.Table.from_pylist(items, schema), directory / "benchmark.parquet")
    return str(directory)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean = [
        (n, generate_text(n, 100), f"source {n % 4}", "aa") for n in range(100, 200)
    ]
    unknown_lang = (300, generate_text(1, 50, "cc"))
    duplicate = (301, generate_text(100, 100).title())
    contaminated = (302, f"{generate_text(302, 40)} {QUESTION}", "web", "aa")
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [*clean, unknown_lang, duplicate, contaminated, *EDGE_CASE_ROWS[:-2]]
        )
    )
    input_path = write_corpus_tables(
        docs_df, tmp_path, [{"item_id": 1, "text": QUESTION}]
    )
    result = collect_records(run(spark, input_path, str(tmp_path / "out")))

    tables = [pq.read_table(tmp_path / "out" / name) for name, _ in STAGES]
    assert all(table.column_names == docs_df.columns for table in tables[:-1])
    id_counts = [
        Counter(table["doc_id"].to_pylist()) for table in (docs_df.toArrow(), *tables)
    ]
    assert id_counts[0] - id_counts[1] == {300: 1, 2: 1, 3: 1, 4: 1, None: 1}
    assert id_counts[1] - id_counts[2] == {301: 1, 1: 1, None: 1}
    assert id_counts[2] - id_counts[3] == {302: 1}
    assert id_counts[4].keys() <= id_counts[3].keys() and id_counts[4][100] == 2
    assert id_counts[5] == id_counts[4]
    assert len({(row["shard"], row["slot"]) for row in result}) == len(result)
    assert_conflicting_columns_unchanged(result)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result_df = run(
        spark, write_corpus_tables(make_documents_df(spark, []), tmp_path, [])
    )
    assert result_df.isEmpty() and result_df.columns[-2:] == ["shard", "slot"]
