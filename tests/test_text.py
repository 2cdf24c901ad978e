import csv
import hashlib
import io
import random

from pyspark.sql.functions import col, struct, transform

from peerlens.functions.csv_text import decode_utf8, split_cells, split_records
from peerlens.functions.numbers import to_exact_int
from peerlens.functions.text import WHITE_SPACE, clean_text, derive_entity_id, to_number
from tests.support import one_by_one as plain


def evaluate(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"cell {data_type}")
    return [row[0] for row in df.select(column_fn(col("cell"))).collect()]


def test_to_number_parses_only_finite_ascii_decimals(spark):
    valid_cases = {
        "12": 12.0,
        "\xa0+7\t": 7.0,
        ".5": 0.5,
        "5.": 5.0,
        "1.2E+03": 1200.0,
        "-0.25": -0.25,
        "1e-999": 0.0,
    }
    invalid_inputs = [
        "98,400",
        "12d",
        "0x1p3",
        "Infinity",
        "NaN",
        "1e999",
        "9" * 400,
        "#DIV/0!",
        "-",
        ".",
        "\u0661",
        "",
        None,
    ]
    assert evaluate(spark, to_number, [*valid_cases, *invalid_inputs]) == [
        *valid_cases.values(),
        *[None] * len(invalid_inputs),
    ]


def test_to_number_drops_commas_when_enabled(spark):
    values = evaluate(
        spark,
        lambda cell: to_number(cell, drop_commas=True),
        ["1,198,400.5", " 12,5 ", ","],
    )
    assert values == [1198400.5, 125.0, None]


def test_to_exact_int_accepts_only_32_bit_integers(spark):
    inputs = [
        "2025.0",
        "2024.5",
        "2147483647",
        "2147483648",
        "-2147483648",
        "-2147483649",
    ]
    values = evaluate(spark, lambda cell: to_exact_int(to_number(cell)), inputs)
    assert values == [2025, None, 2**31 - 1, None, -(2**31), None]


def test_cleaning_random_cells_matches_python_reference(spark):
    rng = random.Random(1)
    tokens = [
        *WHITE_SPACE,
        *"0123456789" * 4,
        *"+-.eE,~!\x1f\u200b\xe9",
        "N/A",
        "nan",
        "None",
        "NAN",
    ]
    cells = ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(5000)]
    cleaned = evaluate(
        spark, lambda cell: struct(clean_text(cell), to_number(cell)), cells
    )
    assert cleaned == [
        (None if plain.is_blank(cell) else plain.strip(cell), plain.parse_number(cell))
        for cell in cells
    ]


def test_derive_entity_id_hashes_raw_name(spark):
    names = ["Truck 1", " Truck 1", "K\xfchler"]
    hashes = [hashlib.md5(name.encode()).hexdigest()[:12] for name in names]
    assert evaluate(spark, derive_entity_id, [*names, " n/a ", None]) == [
        *hashes,
        None,
        None,
    ]


def test_decode_utf8_strips_bom_and_rejects_other_encodings(spark):
    # The non-UTF-8 inputs are synthetic.
    contents = [
        "\xe9".encode("utf-8-sig"),
        "\xe9".encode("latin-1"),
        "a".encode("utf-16"),
        b"",
    ]
    assert evaluate(spark, decode_utf8, contents, "binary") == ["\xe9", None, None, ""]


def test_random_tables_round_trip_through_csv(spark):
    rng = random.Random(2)

    def make_random_cell():
        return "".join(
            rng.choices(
                ['"', ",", "\n", "\r\n", " ", "a", "\u2028", "\\"], k=rng.randrange(4)
            )
        )

    tables = [
        [
            [make_random_cell() for _ in range(rng.randint(1, 4))]
            for _ in range(rng.randrange(4))
        ]
        for _ in range(500)
    ]
    tables.append([['a long, "quoted" cell\n' * 20_000, "end"]])
    csv_texts = []
    for table in tables:
        buffer = io.StringIO(newline="")
        line_terminator = rng.choice(["\n", "\r\n"])
        csv.writer(buffer, lineterminator=line_terminator).writerows(table)
        csv_texts.append(
            buffer.getvalue().removesuffix(rng.choice(["", line_terminator]))
        )
    assert (
        evaluate(
            spark, lambda text: transform(split_records(text), split_cells), csv_texts
        )
        == tables
    )
