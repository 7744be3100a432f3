"""Tests that benchmark leaks are detected verbatim or with substituted values, without false positives."""

import random
import re

import pytest
from pyspark.sql import functions as F

from linkflow.llm import decontamination as leaks
from tests.compare import collect_sorted_rows
from tests.llm.made_up import (
    documents,
    get_executed_plan,
    generate_prose,
    create_df,
    with_colliding_columns,
)

# A synthetic exam question. No span between its placeholders is long enough to count as a leak.
QUESTION_TEMPLATE = (
    "{0} walks to the market and buys {3} {5} of flour. On the way home {1} asks {2} for {4} {5} of"
    " it. How much of the flour is then left for {6} to carry home?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", "Bob", "Alice", "12", "five", "pounds", "Alice"
)
SHORT_QUESTION = "which planet has the most moons"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, "too short"),
    (4, None),
    (5, ""),
    (9, SHORT_QUESTION),
]

FILLER = generate_prose(random.Random(1), 4)
TEXTS = {
    1: f"{FILLER} {ORIGINAL_QUESTION} {FILLER}",
    2: QUESTION_TEMPLATE.format("Chidi", "Mei", "Chidi", "3.5", "2", "kg", "Chidi"),
    3: QUESTION_TEMPLATE.format("Chidi", "Mei", "Ravi", "3.5", "2", "kg", "Noor"),
    4: QUESTION_TEMPLATE.format("Mei", "Mei", "Mei", "3.5", "2", "kg", "Noor"),
    5: ORIGINAL_QUESTION.upper().replace(" ", " \n "),
    6: ORIGINAL_QUESTION.title(),
    7: ORIGINAL_QUESTION.lower().replace("12", "13").replace(".", ""),
    8: " ".join(ORIGINAL_QUESTION.split()[:13]),
    9: " ".join(ORIGINAL_QUESTION.split()[:12]),
    10: f"{FILLER} {SHORT_QUESTION}? It is too short",
    11: f"{generate_prose(random.Random(2), 5_000)} {ORIGINAL_QUESTION}",
    12: FILLER,
    13: "",
    14: None,
}
ROWS = [
    *TEXTS.items(),
    (1, TEXTS[1]),
    (1, FILLER),
    (None, ORIGINAL_QUESTION),
    (None, FILLER),
]
CONTAMINATED_IDS = [1, 2, 5, 6, 7, 8, 10, 11]


@pytest.fixture(scope="module")
def benchmark(spark):
    return with_colliding_columns(
        create_df(spark, BENCHMARK_ITEMS, "item_id long, text string")
    )


def test_replaces_numbers_names_and_units_with_placeholders(spark):
    text = F.lit("Ana ran 1,200.5 m for $3 in two days, a mile a DAY")
    (template,) = spark.range(1).select(leaks.text_to_template(text)).first()
    expected = (
        "<name> ran <number> <unit> for <unit> <number> in <number> <unit> a mile a day"
    )
    assert template == expected.split()


@pytest.mark.parametrize("max_windows", [10_000, 0], ids=["broadcast", "shuffled"])
def test_detects_substituted_values_only_when_consistent(spark, benchmark, max_windows):
    docs = documents(spark, [row for row in TEXTS.items() if row[0] < 5])
    leaks_df = leaks.find_leaks(docs, benchmark, max_broadcast_windows=max_windows)
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_executed_plan(leaks_df)
    )
    assert collect_sorted_rows(
        leaks_df, "doc_id", "item_id", "coverage", "first_word", "changed_slots"
    ) == [
        (1, 1, 1.0, len(FILLER.split()), 0),
        (2, 1, 1.0, 0, 8),
    ]


@pytest.mark.parametrize("max_windows", [10_000, 0], ids=["broadcast", "shuffled"])
def test_detects_substitutions_in_questions_with_many_values(spark, max_windows):
    def format_number_range(start: int, count: int) -> str:
        return " ".join(map(str, range(start, start + count)))

    # These exam questions and their variants are synthetic test data.
    format_weights = (
        "{} has {} kg, {} has {} kg and {} has {} kg. How much is that in total?".format
    )
    format_mean = "Find the mean of {}".format
    suffix = " Use 7 7 7 7 7 7 7 7 7."
    items = [
        format_weights("Tom", 3, "Ann", 5, "Bob", 7),
        format_mean(format_number_range(1, 300)),
        "What is 12 times 7?",
    ]
    items += ["Tom 3 kg, Ann 5 kg, Bob 7 kg", ORIGINAL_QUESTION + suffix]
    texts = {
        1: format_weights("Tom", 3, "Ann", 6, "Bob", 7),
        2: format_weights("Mei", 4, "Noor", 6, "Ravi", 8),
        3: format_weights("Mei", 4, "Noor", 6, "Ravi", 8).split(".")[0],
        4: "What is 15 times 9?",
        5: "Tom 3 kg, Ann 6 kg, Bob 7 kg",
        6: f"{TEXTS[2]} Use 7 7 7 1 2 3 4 5 6.",
        7: format_weights("Mei", 4, "Mei", 6, "Mei", 8),
        8: f"a table of {format_number_range(500, 400)}",
        9: "Mei 1 m, Noor 2 m, Ravi 4 m",
        None: f"{FILLER} {format_mean(format_number_range(500, 300))}",
    }
    benchmark = create_df(spark, enumerate(items), "item_id long, text string")
    docs = documents(spark, texts.items())
    leaks_df = leaks.find_leaks(docs, benchmark, max_broadcast_windows=max_windows)
    assert collect_sorted_rows(
        leaks_df, "doc_id", "item_id", "matched_words", "changed_slots"
    ) == [
        (1, 0, 19, 1),
        (2, 0, 19, 6),
        (3, 0, 13, 6),
        (4, 2, 5, 2),
        (5, 3, 9, 1),
        # Despite the inconsistent number list, the question still matches up to "Use 7 7 7 1".
        (6, 4, len(ORIGINAL_QUESTION.split()) + 5, 9),
        (None, 1, 304, 300),
    ]


def test_report_checks_full_text_of_each_row_independently(spark, benchmark):
    report = leaks.contamination_report(documents(spark, ROWS), benchmark)
    actual = collect_sorted_rows(report, "doc_id", "contaminated", "n_items", "item_id")
    assert len(actual) == len(ROWS)
    assert [row[0] for row in actual if row[1]] == [1, *CONTAMINATED_IDS, None]
    assert (10, True, 2, 2) in actual


def test_decontaminate_preserves_all_columns_of_clean_rows(spark, benchmark):
    rows = [row for row in ROWS if row[0] != 11]
    clean_rows = [
        row
        for row in rows
        if row[1] != ORIGINAL_QUESTION
        and row[1] not in map(TEXTS.get, CONTAMINATED_IDS)
    ]
    decontaminated_df = leaks.decontaminate(documents(spark, rows), benchmark)
    assert collect_sorted_rows(decontaminated_df) == collect_sorted_rows(
        documents(spark, clean_rows)
    )


def test_empty_inputs_produce_no_leaks(spark, benchmark):
    assert leaks.contamination_report(documents(spark, []), benchmark).isEmpty()
    assert (
        leaks.decontaminate(
            documents(spark, [(1, ORIGINAL_QUESTION)]), benchmark.limit(0)
        ).count()
        == 1
    )
