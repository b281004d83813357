"""Small input tables covering edge cases and malformed values.

All data is synthetic, including the model replies and the corrupted text.
"""

import random
from datetime import date, datetime, timedelta

from tests.support import label, month, make_series_key, sheet, make_workbook

NO_BREAK = "\xa0"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
SUNGLASSES = "\N{DARK SUNGLASSES}"
FULLWIDTH_A = "\N{FULLWIDTH LATIN CAPITAL LETTER A}"

COLORS = [
    *[
        "BLACK",
        "matte brown",
        "MATTE BLUE",
        "DARK BLUE/GOLD",
        "NAVY-red",
        "WOLF GREY",
        "SATIN BRUSH",
    ],
    *[
        "BRUSHED GOLD",
        "-RED",
        "RED//BLUE",
        "RED/ /BLUE",
        f"RED-{NO_BREAK}",
        "ZEBRA",
        "zebra",
        "rosé",
    ],
    *[
        "ROSE",
        "50%_OFF",
        "A.C",
        "ABC",
        "",
        " ",
        f"{WIDE_SPACE}GOLD\t",
        "LINE\nBREAK",
        '{"x"} 100%s',
    ],
]
STYLE_TEXTS = [
    *[f"A1/52/{color}" for color in COLORS],
    *[
        "A1",
        "",
        "/",
        "A1/",
        "A1/5",
        "A1/05",
        "A1/5/RED",
        "A1/54/18/NAVY",
        "A1/54/18X/NAVY",
        "A1/BLACK",
    ],
    *[
        "A1/BLACK/GOLD",
        "A1//RED",
        f" A1/ 52{NO_BREAK}/ RED ",
        "A1/52/RED/18",
        "A1/٥٢/RED",
        "A1/52\n",
    ],
    *[
        "A1/5 2/RED",
        "52/54",
        f"A1/52/{SUNGLASSES}",
        f"A1/52/{FULLWIDTH_A}",
        "A1" + "/7" * 3000 + "/RED",
    ],
]
BRAND_LINES = [
    "VELQUOR OPTICAL",
    "LUMBREZZA SUN",
    "ONDRIX BAY X VELQUOR OPTICAL",
    "Velquor Optical",
    "",
]
STYLE_CODES = ["VQ1", "VQ1", "VQ2", "vq2", "VQ3", "VQ3 ", "UNLISTED"]
REGIONS = ["AMER", "AMER", "EMEA", "emea", SUNGLASSES, FULLWIDTH_A]
EDGE_CASE_NUMBERS = [
    *[
        None,
        "",
        " ",
        "1,204",
        "NaN",
        "Infinity",
        "7d",
        "7f",
        "15-",
        "<1",
        "1e999",
        "0x10",
        ".",
        "1e",
        "+-1",
    ],
    *[
        "1.2E2",
        ".5",
        "5.",
        "+7",
        "-40",
        "-0",
        "\t9\n",
        f"{NO_BREAK}6{WIDE_SPACE}",
        "3\x00",
        "٣",
        "1_0",
    ],
]
EDGE_CASE_MONTH_LABELS = [
    None,
    "",
    "13/2023",
    "00/2023",
    "1/2023",
    " 01/2023",
    "01/2023\n",
    "2023-01",
    "01/23",
]
EDGE_CASE_DATES = [
    *[
        "2023-02-30",
        "2/29/2023",
        "2023-13",
        "2023-2-01",
        "2023",
        "23-02-01",
        "2023-02-01T00:00",
        "",
    ],
    *["2023-02-15", "2/29/2024", "02/01/2023", "2023-03", " 2023-04-01", "0/1/2023"],
]
TERMS = [
    "acetate eyewear",
    "metal eyewear",
    "benefit_eyewear",
    "velquor frames",
    "Lumbrezza frames",
]

QUANTITIES = [
    *[
        "120",
        "120.9",
        "-2.5",
        "-0.5",
        "1.5e2",
        "1e30",
        "1e400",
        "9223372036854775807",
        "9223372036854775808",
    ],
    *[
        '"120"',
        '" +7\\t"',
        '"\\u00a0-007"',
        '"107.5"',
        '"1e2"',
        '"about 5"',
        '""',
        '"99999999999999999999"',
    ],
    *[
        "null",
        "true",
        "[4]",
        '{"units": 4}',
        "NaN",
        "-Infinity",
        "012",
        "+1",
        "1.",
        ".5",
        "'5'",
        "None",
    ],
]
REPLIES = [
    *[
        f'{{"Adjusted_Prediction": {quantity}, "Reasoning": "why"}}'
        for quantity in QUANTITIES
    ],
    *[
        None,
        "",
        "  ",
        "no braces",
        "{}",
        "} {",
        "{",
        '{"Adjusted_Prediction": 5',
        '{"Reasoning": "same"}',
    ],
    'So:\r\n```json\n{\n "Adjusted_Prediction": 9,\n "Reasoning": "a {b} \\"c\\"\\n\\u00e9\\\\"\n}\n``` ok',
    '{"Adjusted_Prediction": 1} {"Adjusted_Prediction": 2}',
    '{"Adjusted_Prediction": 1}, {"Adjusted_Prediction": 2}',
    '[{"Adjusted_Prediction": 1}] or {}',
    '[{"Adjusted_Prediction": 1}]',
    '{"Adjusted_Prediction": 1, "Adjusted_Prediction": 2, "Reasoning": "a", "Reasoning": "b"}',
    '{"Adjusted_Prediction": 1, "Adjusted_Prediction": null}',
    '{"adjusted_prediction": 1, "inner": {"Adjusted_Prediction": 2}, "reasoning": "x"}',
    '{"Adjusted_Prediction": 1, "Reasoning": 5}',
    '{"Adjusted_Prediction": 1, "Reasoning": null}',
    '{"Adjusted_Prediction": 1, "Reasoning": ""}',
    '{"Reasoning": {"a": 1, "a": 2}, "Adjusted_Prediction": 1}',
    '{"Adjusted_Prediction": 1,}',
    '{"Adjusted_Prediction": 1, "Reasoning": "raw\nbreak"}',
    '{"Adjusted_Prediction": 1, "Reasoning": unquoted}',
    '{"Adjusted_Prediction": 1, "Reasoning": "bad \\x escape"}',
    "{'Adjusted_Prediction': 1}",
    *[
        '"',
        '""',
        ' a,"b" \\',
        "\\",
        '\\"',
        "\r",
        "\n",
        "a\rb\r\nc\n",
        "#x",
        "null",
        "\\N",
        "\x00",
    ],
    "x" * 20_000,
]


def make_edge_case_tables(seed=7):
    rng = random.Random(seed)
    products = [
        [
            "C",
            rng.choice(BRAND_LINES),
            rng.choice(["007", "7"]),
            rng.choice(STYLE_CODES),
        ]
        + [rng.choice(["9", "10"]), style_text, region]
        for style_text in STYLE_TEXTS
        for region in sorted(set(rng.sample(REGIONS, 2)))
    ]
    forecasts = _make_forecasts(rng, products)
    return {
        "demand_report": _make_report(rng, products),
        "demand_lines": _make_demand_lines(rng, products),
        "workbook_files": _make_workbooks(rng, products),
        "frame_styles": _make_styles(),
        "catalog_sheets": _make_catalog(rng),
        "search_interest": _make_search_interest(rng),
        "issued_forecasts": forecasts,
        "review_replies": _make_replies(rng, len(forecasts)),
        "training_logs": _make_training_logs(rng),
        "category_trends": _make_category_trends(rng),
        "trend_files": _make_trend_files(rng),
        "color_rules": _make_color_rules(),
    }


def _inject_nulls(rng, product):
    return [None if rng.random() < 0.015 else value for value in product]


def _make_report(rng, products):
    def make_rows(labels, selected_products):
        data_rows = [
            _inject_nulls(rng, product)
            + [
                (
                    rng.choice(EDGE_CASE_NUMBERS)
                    if rng.random() < 0.2
                    else str(rng.randrange(60))
                )
                for _ in labels
            ]
            for product in selected_products
        ]
        malformed_rows = [
            [],
            ["collection", *"abcdef", "5"],
            ["C", "L", "M", "S", "G", None, "R", "9"],
            make_series_key()[:6],
        ]
        return [
            ["Title"],
            [label(0)] * 7 + labels,
            *data_rows,
            *malformed_rows,
            data_rows[0],
            data_rows[1][:9],
        ]

    early_labels = [label(offset) for offset in range(14) if offset != 5]
    late_labels = [
        "Overall Result",
        *EDGE_CASE_MONTH_LABELS,
        label(9),
        *map(label, range(19, 7, -1)),
        "Overall Result",
    ]
    reconciled_rows = [
        [*make_series_key(), "1", "2.5", "3.5"],
        [*make_series_key(), "x", None, "0"],
    ]
    return [
        *sheet(1, make_rows([*early_labels, "Overall Result"], products)),
        *sheet(1, make_rows(early_labels, products[:3]), name="brand view"),
        *sheet(2, make_rows(late_labels, products[::2])),
        *sheet(3, [["No header row"], None, [*make_series_key(), "5"]]),
        *sheet(4, [None, [], [*make_series_key(), "5"]]),
        *sheet(5, [None, [None] * 7 + ["Overall Result"], [*make_series_key(), "5"]]),
        *sheet(
            6,
            [
                None,
                [None] * 7 + [label(0), label(1), "Overall Result"],
                *reconciled_rows,
            ],
        ),
    ]


def _make_demand_lines(rng, products):
    labels = [label(offset) for offset in range(16) if offset not in (4, 9)]
    lines = [
        (
            line_id,
            *_inject_nulls(rng, rng.choice(products)),
            rng.choice(EDGE_CASE_MONTH_LABELS if rng.random() < 0.1 else labels),
            rng.choice([None, 0, -9, 2**31 - 1, *range(30)]),
            datetime(2023, 1, 1) + timedelta(days=rng.randrange(900)),
        )
        for line_id in range(900)
    ]
    return lines + rng.sample(lines, 100) + [lines[0]] * 300


def _make_workbooks(rng, products):
    def make_content(offsets, **options):
        demand_values = [0, 3, 8.5, "n/a", None]
        rows = [
            [*product, *[rng.choice(demand_values) for _ in offsets]]
            for product in products[:20]
        ]
        header = [None] * 7 + [label(offset) for offset in offsets]
        return make_workbook(
            {"Notes": [["x"]], "Brand View": [["Title"], header, *rows, rows[0]]},
            **options,
        )

    duplicate_file = make_content([13, 14])
    files = [
        *[
            make_content([5, 12, 13]),
            duplicate_file,
            make_content([13, 20, 21], shared_strings=False),
            duplicate_file,
        ],
        *[
            b"",
            b"<html>",
            duplicate_file[:200],
            make_workbook({"Other": [["x"]]}),
            make_workbook({"Brand View": []}),
        ],
    ]
    arrival_days = [9, 2, 9, 1, 3, 3, 3, 3, 3]
    return [
        (i, f"file{i}.xlsx", datetime(2025, 1, arrival_days[i]), file)
        for i, file in enumerate(files)
    ]


def _make_styles():
    return [
        (5, "VQ1", "Metal", "Round", "Rimless"),
        (2, "VQ1", "Plastic", None, "Full Rim"),
        (9, "VQ1", "Plastic", None, "Full Rim"),
        (3, "VQ2", "Metal", SUNGLASSES, "Half Rim"),
        (4, "VQ3 ", "missing", FULLWIDTH_A, ""),
        (6, "VQ3", None, None, None),
        (7, None, "Wood", "Oval", "Rimless"),
        (8, None, None, "Oval", "Rimless"),
    ]


def _make_catalog(rng):
    values_by_column = {
        "STYLECODE": ["N1", "N2", None],
        "MATERIALNO": ["007", " 12 ", "x", None],
        "EYESIZE": ["52", "5", "", None],
        "COLORDESCRIPTION": [*COLORS, None],
        "FRAMESHAPE": [
            "CAT EYE RECTANGLE",
            "SOFT CAT EYE",
            "rectangle",
            "ROUND",
            " OVAL",
            "éLAN",
            "",
            None,
        ],
        "MATERIALCODE1": [
            "TITANIUM",
            "REC METAL-STAINLESS 2",
            "METAL ALLOY",
            "metal",
            "",
            None,
        ],
        "FRAMECONSTRUCTION": [
            "Full rim",
            "Semi-rimless",
            "FULL RIM",
            "Semi-rimless Full rim",
            None,
        ],
        "SUNOPTICAL": ["SUN", "optical", None],
        "RELEASEDATE": [
            *EDGE_CASE_DATES,
            f"On{NO_BREAK}2023-05-20 \n",
            "2023-05-01 maybe",
            "On\t6/1/2023",
            None,
        ],
        "RETIREDATE": [None],
        "NET.`WT`": ["1.5"],
        "BRAND_NAME": ["own column"],
    }

    def make_rows(workbook_id, sheet_name, columns):
        header = [
            rng.choice([name, name.lower(), f" {name}{NO_BREAK}"]) for name in columns
        ]
        data_rows = [
            [rng.choice(values_by_column[name]) for name in columns]
            + ["a", "b", "c", "d"]
            for _ in range(30)
        ]
        grid = [
            [*header, None, " ", columns[0]],
            *data_rows,
            [],
            [None, None],
            data_rows[0],
            data_rows[1][:2],
        ]
        return [
            (workbook_id, "Velquor", sheet_name, row_number, cells)
            for row_number, cells in enumerate(grid, 1)
        ]

    columns = list(values_by_column)
    return [
        *make_rows(1, "Spring optical", columns),
        *make_rows(1, "Trophy", columns[::-1]),
        *make_rows(
            2,
            "Sun",
            [
                name
                for name in columns
                if name not in ("COLORDESCRIPTION", "FRAMESHAPE")
            ],
        ),
        (3, "Other brand", "No header row", 2, ["N9"]),
    ]


def _make_search_interest(rng):
    def make_export(export_id, term, offsets, choices):
        return [
            (export_id, term, month(offset), rng.choice(choices)) for offset in offsets
        ]

    interest_values = [None, 0, *range(10, 30)]
    return [
        *make_export(
            1,
            "frames",
            [offset for offset in range(-6, 16) if offset != 3],
            interest_values,
        ),
        *make_export(7, "frames", range(8, 12), [None, 50]),
        *make_export(2, "Frames", range(2), interest_values),
        *make_export(3, "größe", range(12), [0]),
        *make_export(4, "", range(12), [None]),
        (5, "mid-month", date(2023, 1, 15), 5),
    ]


def _make_forecasts(rng, products):
    dates = [*map(month, range(2, 18)), date(2023, 3, 31)]
    return [
        (
            forecast_id,
            *_inject_nulls(rng, rng.choice(products)),
            rng.choice(dates),
            rng.randrange(-25, 60),
        )
        for forecast_id in range(400)
    ]


def _make_replies(rng, forecast_count):
    timestamps = [
        datetime(2024, 1, 1),
        datetime(2024, 1, 1, 0, 0, 0, 1),
        datetime(2024, 3, 31, 2, 30, 0, 999_999),
    ]
    replies = [(i, i, timestamps[0], text, None) for i, text in enumerate(REPLIES)]
    for reply_id in range(1000, 1500):
        error = rng.choice([*[None] * 10, "", 'timed "out",\nagain'])
        forecast_id = rng.randrange(forecast_count + 20)
        replies.append(
            (reply_id, forecast_id, rng.choice(timestamps), rng.choice(REPLIES), error)
        )
    return replies + rng.sample(replies, 40)


def _make_training_logs(rng):
    metric_values = [
        None,
        float("nan"),
        float("inf"),
        float("-inf"),
        *map(float, range(40)),
    ]
    logs = [
        (run_id, eval_set, round_no, rng.choice(metric_values), None)
        for run_id in range(8)
        for eval_set in ("learn", "test", "Test")
        for round_no in rng.sample(range(40 * run_id + 1), 8 * run_id + 1)
    ]
    late_improvement_logs = [
        (20, "test", 0, 5.0, 1.0),
        (20, "test", 50, 5.0, 1.0),
        (20, "test", 2**31 - 1, 1.0, 1.0),
    ]
    return [
        *logs,
        *rng.sample(logs, 30),
        *late_improvement_logs,
        (21, "learn", 0, 1.0, 1.0),
    ]


def _make_category_trends(rng):
    valid_dates = [
        f"{month(offset).month}/1/{month(offset).year}"
        for offset in range(-4, 18)
        if offset != 7
    ]
    values = [None, 0, *range(40, 60)]
    date_strings = [*valid_dates, *valid_dates[5:8], *EDGE_CASE_DATES, None]
    rng.shuffle(date_strings)
    return [
        (row_number, text, rng.choice(values), rng.choice(values))
        for row_number, text in enumerate(date_strings)
    ]


def _make_trend_files(rng):
    def make_csv_lines():
        values = [
            "<1",
            "",
            "0",
            '"7"',
            " 8 ",
            "-0.5",
            "33.9",
            "9,extra",
            *map(str, range(40, 60)),
        ]
        monthly_lines = [
            f'"{month(offset)}",{rng.choice(values)}'
            for offset in range(-2, 22)
            if rng.random() < 0.9
        ]
        return [
            *monthly_lines,
            *[f"{text},1" for text in EDGE_CASE_DATES],
            "",
            "2026-01-01",
            '"2026-02-01,5',
            "Source: x",
        ]

    files = {
        f"{term}.csv": [f'"Time","{term}"', *make_csv_lines()] for term in TERMS
    } | {
        "Metal again.csv": ["Time,metal eyewear", *make_csv_lines()[::3]],
        "comma.csv": ['Time,"a, ""b"""', "2023-01-01,1"],
        "nameless.csv": ["Time,", "2023-01-01,1"],
        "header only.csv": ["Time,ondrix bay frames"],
        "upper.CSV": ["Time,x", "2023-01-01,1"],
        "wide.csv": ["Time,x,", "2023-01-01,1"],
        "narrow.csv": ['"Time,x"', "2023-01-01,1"],
        "week.csv": ["time,x", "2023-01-01,1"],
    }
    rows = [
        (name, line_number, line)
        for name, lines in files.items()
        for line_number, line in enumerate(lines, 1)
    ]
    return [*rows, ("headless.csv", 2, "2023-01-01,1")]


def _make_color_rules():
    return [
        (90, "BLUE", None, "blue"),
        (10, "MATTE B", "BLUE", "black"),
        (20, "BLAC", None, "black"),
        (30, "DARK", None, "grey"),
        (40, "RED", None, "red"),
        (50, "ROSÉ", None, "pink"),
        (55, "zebra", None, "striped"),
        (60, "%_", None, "it's \\ odd"),
        (70, "A.C", None, "other"),
        (80, "GOLD", "", "never"),
        (85, "GOLD", None, "gold"),
    ]
