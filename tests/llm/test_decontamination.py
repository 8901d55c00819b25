"""Tests for detecting benchmark items embedded in generated text. All questions are synthetic."""

import random
import re

from standin.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import make_df, collect_sorted_tuples

QUESTION_TEMPLATE = (
    "{0} buys {2} {4} of flour at the market and gives some to {1}, who bakes all day. "
    "If {3} {4} are left when {5} gets home, how much flour did {6} receive?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Mara", "Tom", "12", "3.5", "kilograms", "Mara", "Tom"
)
SHORT_QUESTION = "which river runs through both capitals"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, "too short"),
    (4, None),
    (5, ""),
    (1, ORIGINAL_QUESTION),
    (None, generate_text(-5, 20)),
]

# Each case is (text to embed, is contaminated, is reparameterised).
CASES = [
    (ORIGINAL_QUESTION, True, False),
    (ORIGINAL_QUESTION.upper().replace(" ", "\n"), True, False),
    (ORIGINAL_QUESTION.replace(",", " —").replace("flour", "“flour”"), True, False),
    (" ".join(ORIGINAL_QUESTION.split()[4:18]), True, False),
    (
        ORIGINAL_QUESTION.replace("market", "shop").replace("left", "unused"),
        True,
        False,
    ),
    (
        QUESTION_TEMPLATE.format(
            "Émile", "Ada", "1,200", "seven", "pounds", "Émile", "Ada"
        ),
        True,
        True,
    ),
    (
        QUESTION_TEMPLATE.format("Ada", "Bo", "1", "2", "pounds", "Cy", "Di"),
        False,
        False,
    ),
    (" ".join(ORIGINAL_QUESTION.split()[4:13]), False, False),
    (SHORT_QUESTION, True, False),
    ("too short", False, False),
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return with_clashing_columns(make_df(spark, "item_id bigint, text string", items))


def test_flags_only_copies_and_consistent_reparameterisations(large_scale_spark):
    texts = [
        f"{generate_text(seed, 40)} {text} {generate_text(-seed, 40)}"
        for seed, (text, *_) in enumerate(CASES, start=10)
    ]
    halves = [
        " ".join(ORIGINAL_QUESTION.split()[4:11]),
        " ".join(ORIGINAL_QUESTION.split()[11:18]),
    ]
    rows = make_edge_case_rows() + make_document_rows([*texts, *halves])
    result_df = find_contamination(
        make_documents_df(large_scale_spark, rows), make_benchmark_df(large_scale_spark)
    )
    assert result_df.count() == len(rows)
    expected = [
        (doc_id, is_reparameterised, [2 if text == SHORT_QUESTION else 1])
        for doc_id, (text, is_contaminated, is_reparameterised) in enumerate(CASES)
        if is_contaminated
    ]
    assert (
        collect_sorted_tuples(
            result_df.where("contaminated"), "doc_id", "reparameterised", "item_ids"
        )
        == expected
    )
    assert result_df.where("doc_id = 0").first().matched_tokens == len(
        ORIGINAL_QUESTION.split()
    )


def test_drops_only_contaminated_rows_with_duplicate_ids_and_long_text(spark):
    rows = [
        (1, f"{generate_text(1, 300_000)} {ORIGINAL_QUESTION}", None, None),
        (1, "clean", None, None),
        (None, ORIGINAL_QUESTION, None, None),
    ]
    docs_df = make_documents_df(spark, rows * 2)
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark))
    assert (clean_df.columns, collect_sorted_tuples(clean_df, "text")) == (
        docs_df.columns,
        [("clean",)] * 2,
    )


def test_empty_tables_match_nothing(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, make_document_rows([ORIGINAL_QUESTION])),
            make_benchmark_df(spark, []),
        ).count()
        == 1
    )


def get_contamination_results(spark, items, texts):
    """Embed each text in a generated document and return its ``(reparameterised, item_ids)``. Item IDs start at 1."""
    docs_df = make_documents_df(
        spark,
        make_document_rows(
            [f"{generate_text(1, 20)} {text} {generate_text(2, 20)}" for text in texts]
        ),
    )
    rows = sorted(
        find_contamination(
            docs_df, make_benchmark_df(spark, list(enumerate(items, start=1)))
        ).collect()
    )
    assert all(row.contaminated == bool(row.item_ids) for row in rows)
    return [(row.reparameterised, row.item_ids) for row in rows]


def test_checks_slot_consistency_per_item_for_shared_templates(
    large_scale_spark, monkeypatch
):
    monkeypatch.setattr("standin.operators.joins.MIN_HOT_ROWS", 2)
    four_names = QUESTION_TEMPLATE.format("Ina", "Jo", "8", "9", "grams", "Kai", "Lu")
    two_names = QUESTION_TEMPLATE.format("Uma", "Vi", "6", "7", "ounces", "Uma", "Vi")
    trailing_names = [("Cy", "Di"), ("Ada", "Bo"), ("Bo", "Bo")]
    variants = [
        QUESTION_TEMPLATE.format("Ada", "Bo", "1", "2", "pounds", *names)
        for names in trailing_names
    ]
    actual = get_contamination_results(
        large_scale_spark,
        [ORIGINAL_QUESTION, four_names, two_names],
        [*variants, two_names, two_names.upper()],
    )
    # Uppercase words are not treated as names, so the last text also matches item 2 on its spans without names.
    assert actual == [
        (True, [2]),
        (True, [1, 3]),
        (False, []),
        (False, [1, 3]),
        (False, [1, 2, 3]),
    ]


def test_required_match_length_is_per_item(spark):
    inner = "name the longest river that flows into the northern sea"
    outer = f"look at the map and {inner} without crossing any border"
    texts = [
        inner,
        outer,
        f"{SHORT_QUESTION} look at the map and name the longest river",
    ]
    actual = get_contamination_results(
        spark, [outer, inner, SHORT_QUESTION, inner], texts
    )
    assert actual == [(False, [2, 4]), (False, [1, 2, 4]), (False, [3])]


def test_detects_variants_with_dense_slots_but_ignores_number_lists(spark):
    template = "{} runs {} {unit} in {} minutes. {} runs {} {unit} in {} minutes. Who is faster?"
    number_lists = [", ".join(map(str, range(start, start + 30))) for start in (10, 50)]
    items = [
        template.format("Tom", 5, 20, "Ann", 7, 30, unit="km"),
        f"Sort {number_lists[0]} by size",
    ]
    variant = template.format("Bob", 3, 25, "Eve", 4, 41, unit="miles")
    texts = [
        variant,
        f"Sort {number_lists[1]} by size",
        variant.replace("4 miles", "4 yards"),
        number_lists[1],
        f"{number_lists[1]} by size",
    ]
    assert get_contamination_results(spark, items, texts) == [
        (True, [1]),
        (True, [2]),
        *[(False, [])] * 3,
    ]


def test_multi_word_name_fills_one_slot(spark):
    gift_template = "{0} gives {1} 4 pears. How many did {1} get from {0}?"
    trip_template = "How far is it from {} to {} by boat?"
    items = [
        gift_template.format("Mara", "Tom"),
        trip_template.format("Port Elm Bay", "New Arden"),
    ]
    variants = [
        gift_template.format("Mary Ann Lee", "Jean-Luc"),
        trip_template.format("Oslo", "Riga"),
        trip_template.format("San Remo", "Cape Town"),
    ]
    copies = [items[1], items[1].lower(), f"Exercise {items[0]} Answer"]
    inconsistent = "Ann Lee gives Bo Ray 4 pears. How many did Ray Bo get from Ann Fox?"
    actual = get_contamination_results(spark, items, [*variants, *copies, inconsistent])
    assert actual == [
        (True, [1]),
        (True, [2]),
        (True, [2]),
        (False, [2]),
        (False, [2]),
        (False, [1]),
        (False, []),
    ]


def test_detects_items_with_few_words_but_enough_characters(spark):
    chinese = "小明有{}个苹果，他给了妹妹{}个，还剩下多少个？"
    japanese = "𠮷田さんの町で一番長い川は何ですか。"
    compounds = "Donaudampfschifffahrt rückwärts buchstabieren"
    items = [
        chinese.format(12, 5),
        japanese,
        compounds,
        "too short",
        "苹果",
        "очень коротко",
        None,
    ]
    texts = [
        f"请问{items[0]}谢谢",
        chinese.format(30, 7),
        f"では{japanese}",
        compounds,
        "too short 苹果 очень коротко",
    ]
    actual = get_contamination_results(spark, items, texts)
    assert actual == [
        (False, [1]),
        (True, [1]),
        (False, [2]),
        (False, [3]),
        (False, []),
    ]


def test_reports_short_items_separately_on_exact_match_only(spark):
    texts = [
        "now Solve 3x = 12 please",
        "now Solve 4x = 20 please",
        f"too short {SHORT_QUESTION}",
    ]
    items = [(1, "Solve 3x = 12"), (2, "too short"), (3, SHORT_QUESTION)]
    result_df = find_contamination(
        make_documents_df(spark, make_document_rows(texts)),
        make_benchmark_df(spark, items),
    )
    expected = [(0, False, [], [1]), (1, False, [], []), (2, True, [3], [2])]
    assert (
        collect_sorted_tuples(
            result_df, "doc_id", "contaminated", "item_ids", "short_item_ids"
        )
        == expected
    )


TEMPLATES = [
    "{name0} buys {number0} {unit0} of flour and gives {number1} {unit0} to {name1}. How much does {name0} have left?",
    "What is {number0} plus {number1}?",
    "If {name0} walks {number0} {unit0} and {name1} walks {number1} {unit0}, how much farther did {name1} walk?",
    "A tank holds {number0} {unit0}. {name0} pours {number1} {unit0} into it. Find what is missing to fill the tank.",
]
SLOT_VALUES = {
    "name": ["Mara", "Tom", "DeShawn", "McKay", "Émile", "Li", "LaToya"],
    "number": [
        "3",
        "12",
        "7",
        "1,200",
        "2.5",
        "3/4",
        "nine",
        "twenty-one",
        "forty-two",
        "two hundred five",
    ],
    "unit": ["kg", "pounds", "km", "litres", "m"],
}


def reference_template_matches(text):
    """Return the 1-based IDs of templates found in the text. Repeated slots must match; distinct slots must differ."""

    def build_pattern(template):
        seen = set()
        parts = re.split(r"\{(\w+)\}", template)
        for index, slot in list(enumerate(parts))[1::2]:
            choices = "|".join(map(re.escape, SLOT_VALUES[slot[:-1]]))
            parts[index] = f"(?P={slot})" if slot in seen else f"(?P<{slot}>{choices})"
            seen.add(slot)
        parts[::2] = [" ?" if part == " " else re.escape(part) for part in parts[::2]]
        return "".join(parts)

    matches = (
        (item_id, re.search(build_pattern(template), text))
        for item_id, template in enumerate(TEMPLATES, start=1)
    )
    return [
        item_id
        for item_id, match in matches
        if match and len(set(match.groups())) == len(match.groups())
    ]


def test_detection_of_generated_variants_matches_regex_reference(spark):
    rng = random.Random(4)

    def fill_template(template, select_values):
        slots = {
            f"{kind}{n}": value
            for kind, values in SLOT_VALUES.items()
            for n, value in enumerate(select_values(values))
        }
        return template.format(**slots)

    items = [
        fill_template(template, lambda values: values[:2]) for template in TEMPLATES
    ]
    texts = [
        fill_template(template, lambda values: rng.sample(values, 2))
        for template in TEMPLATES * 75
    ]
    texts += [re.sub(r"(\d) (kg|km|m)\b", r"\1\2", text) for text in texts[:100]]
    texts += [
        "Who is 7 plus 9?",
        *(" ".join(reversed(text.split())) for text in texts[:40]),
    ]
    expected = [reference_template_matches(text) for text in texts]
    assert sum(map(bool, expected)) == 400
    assert [
        item_ids for _, item_ids in get_contamination_results(spark, items, texts)
    ] == expected
