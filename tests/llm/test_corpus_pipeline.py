"""End-to-end pipeline tests on a synthetic corpus that exercises every filtering stage."""

from __future__ import annotations

import random

import corpus_pipeline
from tallyweir.queries.support import table_path

# Passthrough columns whose names collide with the stages' intermediate columns.
EXTRA_COLUMNS = ("toxicity_score", "lang_pred", "row", "kept", "decoded")


def generate_text(seed, num_words=60):
    rng = random.Random(seed)
    syllables = ["ta", "lu", "mi", "ro", "ken", "sa", "vel", "no"]
    return " ".join("".join(rng.choices(syllables, k=4)) for _ in range(num_words))


def test_applies_every_filter_and_encodes_all_clean_documents(spark, frame, tmp_path):
    benchmark_item = f"{generate_text(900, 20)}? {generate_text(901, 5)}."
    texts = {doc_id: generate_text(doc_id) for doc_id in range(60)} | {
        60: generate_text(60, 20_000)
    }
    clean_ids = set(texts)
    texts |= {doc_id: f"{generate_text(doc_id)} nitwit" for doc_id in range(100, 115)}
    texts |= {
        200: None,
        201: "",
        202: "12 34",
        203: "жук щит юла",
        300: texts[1],
        301: f"{texts[2]} ta",
    }
    texts |= {400: f"{generate_text(400)} {benchmark_item} {generate_text(401)}"}
    rows = [
        (doc_id, text, "xx" if doc_id < 200 else None, None, *EXTRA_COLUMNS)
        for doc_id, text in texts.items()
    ]
    schema = "doc_id long, " + ", ".join(
        f"`{name}` string" for name in ("text", "lang", "source", *EXTRA_COLUMNS)
    )
    tables = {
        "documents": frame(schema, rows + rows[:1]),
        "labels": frame(
            "doc_id long, toxic int",
            [(doc_id, int(doc_id >= 100)) for doc_id in texts if doc_id < 112],
        ),
        "benchmark": frame(
            "item_id long, text string", [(1, benchmark_item), (2, None)]
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(table_path(str(tmp_path), name))

    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns == [
        "doc_id",
        "lang",
        "source",
        *EXTRA_COLUMNS,
        "n_tokens",
        "token_ids",
        "round_trip",
    ]
    encoded_rows = result_df.collect()
    assert sorted(row.doc_id for row in encoded_rows) == sorted(clean_ids)
    assert all(
        row.round_trip
        and row.n_tokens == len(row.token_ids)
        and row[3:-3] == EXTRA_COLUMNS
        for row in encoded_rows
    )


def test_empty_input_produces_empty_output(spark, empty_dir):
    assert corpus_pipeline.run(spark, str(empty_dir)).isEmpty()
