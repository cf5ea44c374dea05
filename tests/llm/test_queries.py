"""Tests for the built-in corpus queries and the pipeline, using the sample tables."""

import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import duckdb
import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from mailclock.llm import queries
from mailclock.sources.scratch import materialize
from tests.llm.corpus import (
    make_corpus,
    generate_text,
    tokenizer_file,
    with_extra_columns,
    split_words,
)
from tests.support import to_row_multiset, get_executed_plan, rows


@pytest.fixture(scope="module")
def tables(sample_export):
    connection = duckdb.connect()
    for name in ("documents", "labels", "embeddings", "pages"):
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{sample_export}/{name}.parquet'"
        )
    return connection


@pytest.fixture(scope="module")
def texts(tables):
    return dict(
        tables.sql(
            "SELECT doc_id, coalesce(text, '') FROM documents ORDER BY doc_id"
        ).fetchall()
    )


@pytest.fixture(scope="module")
def quality(tables):
    return dict(tables.sql("SELECT doc_id, quality FROM labels").fetchall())


@pytest.fixture(scope="module")
def pieces():
    return SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))


def test_near_duplicates_match_reference_sql(spark, sample_export, tables):
    expected = tables.sql(queries.NEAR_DUPLICATES_SQL).to_arrow_table()
    assert to_row_multiset(
        queries.near_duplicates(spark, sample_export).toArrow()
    ) == to_row_multiset(expected)


def test_rule_verdicts_match_reference_sql_and_quality_labels(
    spark, sample_export, tables, quality
):
    actual = queries.rule_verdicts(spark, sample_export).toArrow()
    assert to_row_multiset(actual) == to_row_multiset(
        tables.sql(queries.RULE_VERDICTS_SQL).to_arrow_table()
    )
    assert not any(row["kept"] and row["base_failed"] for row in actual.to_pylist())
    labelled_rows = [
        row
        for row in actual.to_pylist()
        if row["doc_id"] in quality and not row["base_failed"]
    ]
    assert (
        np.mean([row["kept"] == quality[row["doc_id"]] for row in labelled_rows]) > 0.98
    )


def test_source_mix_meets_per_source_targets(spark, sample_export, texts):
    by_source = defaultdict(list)
    for row in queries.source_mix(spark, sample_export).collect():
        assert row["size"] == len(split_words(texts[row.doc_id]))
        assert row.taken == len(row.shards) * row["size"] <= 2 * row["size"]
        by_source[row.source].append(row)
    total_words = sum(len(split_words(text)) for text in texts.values())
    assert sum(
        source_rows[0].target for source_rows in by_source.values()
    ) == pytest.approx(1.5 * total_words)
    for source_rows in by_source.values():
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(row["size"] for row in source_rows) / 2
        )


def test_line_deduplication_removes_frequent_lines_and_keeps_most_unique_lines(
    spark, sample_export, texts
):
    cleaned = dict(
        rows(queries.deduplicated_lines(spark, sample_export), "doc_id", "text")
    )
    assert cleaned.keys() == texts.keys()
    line_counts = Counter(
        line
        for text in set(texts.values())
        for line in set(text.split("\n"))
        if split_words(line)
    )
    retained_lines = {line for text in cleaned.values() for line in text.split("\n")}
    assert (
        max(line_counts[line] for line in retained_lines)
        < 5
        < max(line_counts.values())
    )
    assert (
        np.mean(
            [
                line in retained_lines
                for line, count in line_counts.items()
                if count == 1
            ]
        )
        > 0.98
    )


def test_document_shards_report_size_checksum_and_assignment(
    spark, sample_export, texts
):
    shards_df = queries.document_shards(spark, sample_export)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert rows(shards_df, "doc_id", "size", "text_crc32") == expected
    assert set(rows(shards_df, "shard", "grown_shard")) == {
        (shard, new_shard) for shard in range(8) for new_shard in (shard, 8)
    }


def test_piece_digests_match_sentencepiece(spark, sample_export, texts, pieces):
    def hash_text(text):
        return sha256(text.encode()).hexdigest()

    expected = [
        (
            doc_id,
            len(ids),
            hash_text(",".join(map(str, ids))),
            hash_text(pieces.decode(ids)),
        )
        for doc_id, ids in zip(texts, pieces.encode(list(texts.values())))
    ]
    assert rows(queries.piece_round_trip(spark, sample_export)) == expected


@pytest.mark.parametrize("given", [[None, ""], [None, "one word", "", " é\n語 ", "a"]])
def test_piece_round_trip_uses_single_arrow_eval_node(spark, tmp_path, pieces, given):
    documents = spark.createDataFrame(
        list(enumerate(given)), "doc_id long, text string"
    )
    documents.coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.piece_round_trip(spark, str(tmp_path))
    assert get_executed_plan(result_df).count("ArrowEvalPython") == 1

    def compute_digests(ids):
        return [
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), pieces.decode(ids))
        ]

    encoded = pieces.encode([text or "" for text in given])
    assert rows(result_df) == [
        (doc_id, len(ids), *compute_digests(ids)) for doc_id, ids in enumerate(encoded)
    ]


def test_token_checksums_match_reference_tokenizer(spark, sample_export, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    expected = []
    offset = 0
    for doc_id, encoding in zip(
        texts, tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    ):
        ids = np.array([*encoding.ids, 2], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert rows(queries.token_file_round_trip(spark, sample_export)) == expected


def test_neighbours_have_high_recall(spark, sample_export, tables):
    ids, vectors = map(
        np.array,
        zip(*tables.sql("SELECT vec_id, embedding FROM embeddings").fetchall()),
    )
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    expected = {
        (ids[row], neighbour_id)
        for row in np.flatnonzero(ids % 20 == 0)
        for neighbour_id in ids[np.argsort(-scores[row])[:20]]
    }
    actual = rows(
        queries.embedding_neighbours(spark, sample_export), "query_id", "vec_id"
    )
    assert len(actual) == len(expected)
    assert len(expected.intersection(actual)) >= 0.9 * len(expected)


def test_extracted_page_text_matches_source_documents(spark, sample_export, texts):
    normalized_texts = {" ".join(text.split()) for text in texts.values()}
    for page in queries.page_texts(spark, sample_export).collect():
        assert " ".join(page.text.partition("\n\n")[2].split()) in normalized_texts
        assert page.n_chars == len(page.text)


def test_held_out_quality_predictions_meet_minimum_recall(
    spark, sample_export, quality
):
    predictions = queries.quality_scores(spark, sample_export).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    for label, min_recall in ((0, 0.8), (1, 0.98)):
        is_correct = [
            row.predicted == label
            for row in predictions
            if row.held_out and quality.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) >= min_recall


def test_each_pipeline_stage_applies_its_transformation(
    spark, sample_export, quality, pieces
):
    outputs = [queries.read_table(spark, sample_export, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], sample_export)))
    assert all(output.dtypes == outputs[0].dtypes for output in outputs[:-1])
    _, filtered, cleaned, deduplicated, mixed, encoded = (
        output.collect() for output in outputs
    )

    retained_ids = {row.doc_id for row in filtered}
    assert (
        np.mean(
            [(doc_id in retained_ids) == label for doc_id, label in quality.items()]
        )
        > 0.97
    )
    assert (
        0.9
        < sum(row.n_chars for row in cleaned) / sum(row.n_chars for row in filtered)
        < 1
    )
    assert all(row.n_chars == len(row.text) for row in cleaned)
    assert (
        len({row.text for row in deduplicated})
        == len(deduplicated)
        < len({row.text for row in cleaned})
    )
    assert set(mixed) <= set(deduplicated) <= set(cleaned)
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in stage)
        for stage in (deduplicated, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.03)
    expected = sorted((row.doc_id, pieces.encode(row.text)) for row in mixed)
    assert sorted((row.doc_id, row.ids) for row in encoded) == expected


def write_tables(spark, export_dir, records):
    documents = make_corpus(spark, records, "lang string, source string, n_chars long")
    with_extra_columns(documents, "score", "shard", "n_dropped_lines").write.parquet(
        f"{export_dir}/documents.parquet"
    )
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(
        f"{export_dir}/labels.parquet"
    )
    return str(export_dir)


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    texts = [
        (1, None),
        (2, ""),
        (3, generate_text(30, 1)),
        (3, generate_text(30, 1)),
        (4, generate_text(30, 1)),
        (None, generate_text(100_000, 2)),
    ]
    export_dir = write_tables(
        spark, tmp_path, [(*row, None, None, None) for row in texts]
    )
    docs = queries.read_table(spark, export_dir, "documents")
    for _, stage in corpus_pipeline.STAGES:
        assert set(rows(docs, "score", "shard", "n_dropped_lines")) == {("mine",) * 3}
        docs = materialize(stage(spark, docs, export_dir))
    assert {row.doc_id for row in docs.collect()} == {None, 3}


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_tables(spark, tmp_path, []))) == []
