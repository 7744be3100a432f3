"""Tests that each pipeline stage handles its injected cases without flagging clean documents."""

import random

import pytest

import corpus_pipeline
from linkflow.llm.corpus import read_table
from linkflow.runtime import materialise
from tests.compare import collect_sorted_rows
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    LABEL_SCHEMA,
    generate_junk_text,
    generate_prose,
    create_df,
    with_colliding_columns,
)

COPY, NEAR_COPY, LEAK, SECRET, LONG, NULL, EMPTY = range(1_000, 1_007)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(9)
    benchmark_text = generate_prose(rng, 3)
    texts = {
        n: (
            generate_prose(rng, rng.randint(8, 30))
            if n % 4
            else generate_junk_text(rng, 80 + n)
        )
        for n in range(200)
    }
    texts[COPY], texts[NEAR_COPY] = texts[1], f"{texts[2]} Fin."
    texts[LEAK] = f"{generate_prose(rng, 10)} {benchmark_text}"
    # The password is a fake test value.
    texts[SECRET] = f"{generate_prose(rng, 20)} password=madeupforthetest"
    texts[LONG], texts[NULL], texts[EMPTY] = generate_prose(rng, 5_000), None, ""
    rows = [
        (n, text, "en", f"site{n % 3}", len(text or "")) for n, text in texts.items()
    ]
    rows += [rows[3], (None, generate_prose(rng, 10), None, None, None)]

    path = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": with_colliding_columns(create_df(spark, rows, DOCUMENT_SCHEMA)),
        "labels": create_df(
            spark, [(n, int(n % 4 > 0 or n > 200), 0) for n in texts], LABEL_SCHEMA
        ),
        "benchmark": create_df(
            spark, [(1, benchmark_text)], "item_id long, text string"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_stage_drops_or_redacts_expected_documents(spark, folder):
    docs = read_table(spark, folder, "documents")
    input_dtypes = docs.dtypes
    snapshots = [collect_sorted_rows(docs)]
    for _, stage in corpus_pipeline.STAGES:
        docs = materialise(stage(spark, docs, folder))
        assert docs.dtypes == input_dtypes
        snapshots.append(collect_sorted_rows(docs))

    low_quality_ids, duplicate_ids, contaminated_ids, redacted_ids, unsampled_ids = (
        {row[0] for row in set(before) - set(after)}
        for before, after in zip(snapshots, snapshots[1:])
    )
    assert low_quality_ids == set(range(0, 200, 4))
    assert (duplicate_ids, contaminated_ids, redacted_ids) == (
        {COPY, NEAR_COPY},
        {LEAK},
        {SECRET},
    )
    assert len(snapshots[3]) == len(snapshots[4]) == len(set(snapshots[4]))
    (redacted_row,) = set(snapshots[4]) - set(snapshots[3])
    assert redacted_row[1].endswith(". [SECRET]")
    assert redacted_row[4] == len(redacted_row[1])
    assert unsampled_ids and set(snapshots[5]) < set(snapshots[4])


def test_empty_corpus_returns_empty_output(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, folder, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
