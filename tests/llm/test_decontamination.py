import random

import pyarrow.parquet as pq
import pytest

from tests.llm import brute_force
from tests.llm.support import (
    to_multiset,
    replace_random_words,
    get_executed_plan,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tickertone.llm import queries
from tickertone.llm.benchmark_index import BenchmarkIndex
from tickertone.llm.decontamination import find_benchmark_items, remove_contaminated

# All questions are synthetic test data.
QUESTION_TEMPLATE = (
    "{a} walks {x} {unit} every morning and meets {b} near the old mill. Then {b2} joins {a2} for another {y} {unit2}."
    " How far has {a3} walked before breakfast?"
)
PASSAGE = generate_text("benchmark", 40)


def format_question(a="Tom", b="Ann", x="3", y="4", unit="miles", **overrides):
    return QUESTION_TEMPLATE.format(
        **{"a2": a, "a3": a, "b2": b, "unit2": unit, **overrides},
        a=a,
        b=b,
        x=x,
        y=y,
        unit=unit,
    )


def items(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "item_id bigint, text string")
    )


@pytest.fixture(params=["broadcast", "shuffled"])
def any_join(request):
    if request.param == "shuffled":
        request.getfixturevalue("nothing_fits")


def test_matches_items_only_with_consistent_slot_substitutions(spark, any_join):
    texts = {
        "literal": f"{generate_text(1, 30)} {format_question()} {generate_text(2, 30)}",
        "new values": format_question("Priya", "Émile", "1,250.5", "seven", "km"),
        "lower case": format_question().lower(),
        "upper case without punctuation": format_question().upper().replace(".", "\n"),
        "thirteen words": " ".join(PASSAGE.split()[5:18]),
        "short item": "well, which river crosses the northern plain? nobody knows",
        "same numbers": "1 2 3 4 5 6 7 8 9 10 11 12 13 14",
        "unrelated slots": format_question(
            "Priya", "Omar", a2="Lee", a3="Kim", b2="Zoe", unit2="kg"
        ),
        "twelve words": " ".join(PASSAGE.split()[5:17]),
        "other numbers": "5 2 9 4 5 1 7 3 9 10 41 12 17 14",
        "tiny item as a line": "well\nyes, indeed!\nso it is",
        "tiny item within a line": "yes indeed it is",
    }
    benchmark = [
        (1, format_question()),
        (1, format_question()),
        (None, PASSAGE),
        (3, "Which river crosses the northern plain?"),
    ]
    benchmark += [(4, texts["same numbers"]), (5, "Yes indeed."), (6, None), (7, "")]
    result = find_benchmark_items(
        create_documents_df(spark, list(enumerate(texts.values()))),
        items(spark, benchmark),
    )
    matches_by_case = {
        list(texts)[doc_id]: [
            (match.item_id, match.coverage, match.n_changed_slots) for match in matches
        ]
        for doc_id, matches in result.collect()
    }
    assert matches_by_case == {
        **dict.fromkeys(texts, []),
        "literal": [(1, 1.0, 0)],
        "new values": [(1, 1.0, 9)],
        "lower case": [(1, 1.0, 0)],
        "upper case without punctuation": [(1, 1.0, 0)],
        "thirteen words": [(None, 13 / 40, 0)],
        "short item": [(3, 1.0, 0)],
        "same numbers": [(4, 1.0, 0)],
        "tiny item as a line": [(5, 1.0, 0)],
    }


def get_matched_item_ids(spark, texts, benchmark):
    matches_df = find_benchmark_items(
        create_documents_df(spark, list(enumerate(texts))),
        items(spark, list(enumerate(benchmark))),
    )
    return [
        item_ids
        for _, item_ids in sorted(
            matches_df.select("doc_id", "matches.item_id").collect()
        )
    ]


def test_slot_heavy_questions_match_with_substituted_values(spark):
    race_template = "{} ran {} {} in {} {} and {} ran {} {} in {} {}. Who was faster?"
    cases = {
        race_template.format(
            *"Tom 5 miles 40 minutes Ann 3 miles 30 minutes".split()
        ): race_template.format(*"Priya 12 km 2 hours Omar 9 km 1 hours".split()),
        "Convert 7 km to miles.": "Convert 12 km to miles.",
        "Sort the list 5 3 8 1 9 2 7 4 6": "Sort the list 15 13 18 11 19 12 17 14 16",
        "Define photosynthesis briefly": "Define photosynthesis briefly",
    }
    texts = [*cases.values(), "Berlin 3 days to weeks", "9 8 7 6 5 4 3 2 1 " * 9]
    assert get_matched_item_ids(spark, texts, cases) == [[0], [1], [2], [3], [], []]


def test_shared_instruction_is_not_matched_or_indexed_per_item(spark):
    instruction_a = generate_text("instruction", 18)
    instruction_b = generate_text("other instruction", 18)
    benchmark = [f"{instruction_a} {generate_text(n, 3 + n % 20)}" for n in range(300)]
    benchmark += [f"{instruction_b} What is {n} plus {n + 1}?" for n in range(300)] + [
        PASSAGE
    ] * 5
    item_prefix = " ".join(benchmark[7].split()[:20])
    texts = [
        instruction_a,
        item_prefix,
        instruction_b,
        benchmark[0],
        generate_text(19, 22),
        f"{instruction_b} What is 1000 plus 7?",
        PASSAGE[:150],
    ]
    expected = [[], [], [], [0], [19], list(range(300, 600)), list(range(600, 605))]
    assert get_matched_item_ids(spark, texts, benchmark) == expected

    index = BenchmarkIndex.build(
        items(spark, list(enumerate(benchmark))), window=8, min_tokens=13, max_sharing=3
    )
    assert max(to_multiset(index.windows.table.select("hash")).values()) == 1


def test_results_on_generated_variants_match_brute_force(spark):
    rng = random.Random(5)
    values = {
        "NAME": ["Tom", "Ann", "Omar", "Kim"],
        "NUMBER": ["3", "12", "7.5"],
        "UNIT": ["km", "kg", "hours"],
    }
    get_slot_type = {
        value: slot_type for slot_type, options in values.items() for value in options
    }.get
    all_values = [value for options in values.values() for value in options]

    def make_variant(item: list[str], seed: int) -> str:
        mapping = {
            old: new
            for options in values.values()
            for old, new in zip(options, rng.sample(options, len(options)))
        }
        noise_rate = rng.choice([0, 0, 0.5])
        noisy_words = (
            (
                rng.choice(values[get_slot_type(w)])
                if w in mapping and rng.random() < noise_rate
                else w
            )
            for w in item
        )
        words = [mapping.get(word, word) for word in noisy_words]
        words.insert(rng.randrange(3 * len(words)), "moreover")
        return f"{generate_text(-seed, 5)} {replace_random_words(' '.join(words), seed, rng.choice([0, 0, 1, 2]))}"

    benchmark = [
        [
            word if i % 4 == 0 or rng.random() < 0.4 else rng.choice(all_values)
            for i, word in enumerate(base_text.split())
        ]
        for base_text in (generate_text(f"item {n}", 5 + 4 * n) for n in range(8))
    ]
    texts = [make_variant(benchmark[n % 8], n + 1) for n in range(160)]
    expected = []
    benchmark = [" ".join(item) for item in benchmark]
    for n, text in enumerate(texts):
        item = benchmark[n % 8]
        n_tokens = max(
            brute_force.count_covered_item_tokens(text, case_variant, get_slot_type)
            for case_variant in (item, item.lower())
        )
        expected.append(
            (n, [n % 8], [n_tokens])
            if n_tokens >= min(13, len(item.split()))
            else (n, [], [])
        )
    matches_df = find_benchmark_items(
        create_documents_df(spark, list(enumerate(texts))),
        items(spark, list(enumerate(benchmark))),
    )
    assert to_multiset(
        matches_df.select("doc_id", "matches.item_id", "matches.n_tokens")
    ) == to_multiset(expected)
    assert 40 < sum(bool(item_ids) for _, item_ids, _ in expected) < 130


def test_matches_long_item_without_truncation(spark):
    item = generate_text("long item", 20_000)
    assert to_multiset(
        find_benchmark_items(
            create_documents_df(spark, [(1, item)]), items(spark, [(2, item)])
        )
    ) == to_multiset([(1, [(2, 20_000, 1.0, 0)])])


def test_removes_contaminated_rows_and_preserves_edge_case_rows_and_columns(spark):
    clean = [*make_edge_case_documents(), (1, ",".join("1" * 30_000))]
    contaminated = [
        (907, PASSAGE),
        (907, PASSAGE),
        (None, PASSAGE),
        (2, f"{generate_text(3, 30_000)} {PASSAGE}"),
    ]
    docs = create_documents_df(spark, clean + contaminated)
    benchmark = items(spark, [(1, PASSAGE)])
    clean_df = remove_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns and to_multiset(clean_df) == to_multiset(
        create_documents_df(spark, clean)
    )
    assert len(find_benchmark_items(docs, benchmark).collect()) == len(
        clean + contaminated
    )


def test_handles_empty_documents_or_empty_benchmark(spark):
    assert (
        find_benchmark_items(
            create_documents_df(spark, []), items(spark, [(1, PASSAGE)])
        ).collect()
        == []
    )
    assert to_multiset(
        find_benchmark_items(
            create_documents_df(spark, [(1, PASSAGE)]), items(spark, [])
        )
    ) == to_multiset([(1, [])])


def test_report_lists_verbatim_matches_without_python_udfs_or_cross_joins(
    spark, corpus, corpus_dir
):
    benchmark = (
        pq.read_table(f"{corpus_dir}/benchmark.parquet").sort_by("item_id").to_pylist()
    )
    expected = {
        n: ",".join(str(item["item_id"]) for item in benchmark if item["text"] in text)
        for n, text in corpus
    }
    report = queries.benchmark_overlap(spark, corpus_dir)
    assert {row.doc_id: row.item_ids for row in report.collect()} == expected and any(
        expected.values()
    )
    assert not any(
        operator in get_executed_plan(report)
        for operator in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )
