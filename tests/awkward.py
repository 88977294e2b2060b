"""Generators for small input tables full of edge cases. All data, including the corrupted text, is synthetic.

Values are sampled from short lists, so nulls, ties, duplicate rows and key collisions are common.
"""

import random
from datetime import date, datetime, timedelta

from billweave.sources.schemas import FEEDS
from tests.support import INF, NAN

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"

NAMES = [
    *[
        None,
        "",
        " ",
        "Acme",
        "acme",
        " Acme ",
        "ACME\N{NO-BREAK SPACE}",
        "Acne",
        "Ａｃｍｅ",
    ],
    *[
        'Say "hi", Inc.',
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf",
        "#1",
        "a:b|c",
        "null",
    ],
    *[
        "Café",
        "Cafe\N{COMBINING ACUTE ACCENT}",
        "Жук",
        "\N{ROCKET}",
        "\N{HALFWIDTH BLACK SQUARE}",
        "x" * 300,
    ],
    *[f"Client {letter * 3}" for letter in "abcdefghijkl"],
]
PROJECTS = [
    None,
    "",
    "Acme",
    "ROOF",
    "roof",
    'THE "BIG" ONE',
    "A,B",
    "IN\\OUT",
    "WALL",
    "GATE",
]
AMOUNTS = [
    *[
        "$100",
        "$100.00",
        " $100 ",
        "100",
        "-$100",
        "$1,200.50",
        "$1,200.504",
        "$0",
        "-0.0",
        "$2.125",
        "1e3",
    ],
    *[
        "$64.25",
        "$75.50",
        "$80",
        "$99,000.00",
        None,
        "",
        "$",
        "TBD",
        "($5.00)",
        "USD 5",
        "€1.200,50",
    ],
]
DATES = [
    *[None, date(1970, 1, 1), date(2099, 12, 31)],
    *[
        date(2023, 1, 1) + timedelta(days)
        for days in (0, 7, 15, 89, 90, 180, 271, 364, 365, 455, 547, 639, 700)
    ],
]
NUMBERS = [None, -1, 0, 1, 2, 3, 4, 7, 8, 20, 2**63 - 1]
HOURS = [None, 0.0, -0.0, -2.5, 2.5, 0.25, 1.0, 4.0, 8.0, 8.0, 40.0]
COORDINATES = [
    *[
        (None, None),
        (0.0, 0.0),
        (-0.0, 0.0),
        (NAN, NAN),
        (None, 3.0),
        (3.0, NAN),
        (0.0, 3.0),
        (120.0, 45.0),
    ],
    *[
        (INF, 1.0),
        (90.0, 10.0),
        (89.95, -170.0),
        (-90.0, 0.0),
        (10.0, 179.99),
        (10.0, -179.99),
        (10.0, 180.0),
    ],
    *[(48.1, 11.5), (48.1, 11.6), (48.2, 11.5), (-0.5, -0.5), (48.32, 11.5)],
]
LABELS = ["Customer", "Project", "Invoice", "Employee", "Company"] * 3 + [
    "Office",
    "customer",
    "",
]
EDGE_PATTERNS = [
    ("Customer", "OWNS", "Project"),
    ("Customer", "OWNS", "Company"),
    ("Company", "OWNS", "Company"),
    ("Customer", "HAS_INVOICE", "Invoice"),
    ("Employee", "WORKED_FOR", "Customer"),
    ("Employee", "WORKED_ON", "Project"),
    ("Customer", "BELONGS_TO", "Company"),
    ("Company", "LOCATED_AT", "Office"),
    ("Customer", "owns", "Project"),
]
CSV_VALUES = {
    "Customer_Name": [
        "Acme",
        "Acme",
        " Acme ",
        'Say "hi", Inc.',
        "back\\slash\\",
        "Жук",
        "",
        "Client aaa",
        '"',
    ],
    "Project_Name": [*PROJECTS[1:], "UNLISTED"],
    "Employee_Name": ["Ann", "Bo", "", "Acme"],
    "Invoice_Number": [
        "1",
        "2",
        "3",
        "+4",
        "007",
        "5",
        "-1",
        "3000000000",
        "9" * 20,
        "1.5",
        " 2",
        "",
    ],
    "Amount": [amount or "" for amount in AMOUNTS],
    "Date": ["2025-01-31"] * 4
    + ["2024-02-29"] * 4
    + ["2025-02-29", "2025-1-5", "2025", "01/05/2025", ""],
    "Hours": ["8", "8.0", "2.5", "1e1", "-0.0", "0", ".5", "", "n/a"],
    "lat": ["48.1", "7", "NaN", "", "north"],
    "lon": ["11.5", "-3", "NaN", ""],
}


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all seven input tables. With an odd seed, graph IDs span the full 64-bit range."""
    rng = random.Random(seed)
    choice = rng.choice

    def sample_value(common_values: list, rare_values: list):
        return choice(rare_values if rng.random() < 0.02 else common_values)

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rng.sample(rows + rows[::5], len(rows) + len(rows[::5]))

    def sample_amount() -> str | None:
        return sample_value(AMOUNTS, ["NaN", "Infinity", "-Infinity"])

    projects = [
        (choice(PROJECTS), choice(NAMES[:26]), *choice(COORDINATES)) for _ in range(150)
    ]
    invoices = [
        (choice(NAMES[:30]), choice(NUMBERS), sample_amount(), choice(DATES))
        for _ in range(400)
    ]
    invoices.append(("Only huge invoices", 1, "1e13", date(2022, 5, 5)))
    expenses = [(choice(NAMES), sample_amount(), choice(DATES)) for _ in range(150)]
    entries = [
        (
            choice(NAMES),
            choice([*PROJECTS, "UNLISTED"]),
            choice(NAMES[:28]),
            sample_value(HOURS, [NAN, INF, -INF]),
        )
        for _ in range(150)
    ]
    entries += [(*choice(entries)[:3], choice(HOURS)) for _ in range(200)]
    entries += [(choice(NAMES), *choice(entries)[1:]) for _ in range(100)]
    entries += [
        (f"Twin of {name}", *rest)
        for name, *rest in entries
        if name in NAMES[3:9] and rng.random() < 0.8
    ]
    return {
        "projects": add_duplicates(projects),
        "invoices": add_duplicates(invoices),
        "expenses": add_duplicates(expenses),
        "time_entries": add_duplicates(entries),
        "export_files": [
            _generate_export_file(rng, file_id)
            for file_id in rng.sample(range(-20, 200), 120)
        ],
        **_generate_stored_graph(rng, wide_ids=seed % 2 == 1),
    }


def _generate_export_file(rng: random.Random, file_id: int) -> tuple:
    choice = rng.choice
    feed = choice(list(FEEDS))
    header = FEEDS[feed].header
    columns = header.split(",")

    def generate_line() -> str:
        values = [choice(CSV_VALUES[column]) for column in columns]
        fields = [
            (
                '"' + value.replace('"', '""') + '"'
                if set(value) & set('",') or rng.random() < 0.1
                else value
            )
            for value in values
        ]
        record = ",".join(fields)
        malformed_lines = [
            "",
            " ",
            header,
            record + ",",
            record + '"',
            '"' + record,
            'a"b' + record,
            '"a"b' + record,
        ]
        return choice(malformed_lines) if rng.random() < 0.15 else record

    header_variants = [
        header.lower(),
        header.replace(",", ", "),
        ",".join(columns[::-1]),
        header + ",Amount",
    ]
    header_variants += [
        ",".join(columns[1:]),
        "",
        generate_line(),
        "Amount,Amount,lat,lat",
        BOM + BOM + header,
    ]
    lines = [generate_line() for _ in range(choice([0, 1, 6, 12, 20]))]
    line_ending = choice(["\n", "\r\n"])
    first_line = (
        choice(header_variants)
        if rng.random() < 0.3
        else choice([header, header, BOM + header])
    )
    text = line_ending.join([first_line, *lines, *lines[:2]]) + choice(
        ["", line_ending]
    )
    return (
        file_id,
        choice([feed] * 15 + [feed.upper()]),
        f"export-{rng.randrange(15)}.csv",
        datetime(2025, 1, 1) + timedelta(hours=rng.randrange(6)),
        choice([None, "", BOM]) if rng.random() < 0.06 else text,
    )


def _generate_stored_graph(
    rng: random.Random, wide_ids: bool
) -> dict[str, list[tuple]]:
    choice = rng.choice

    def generate_ids(count: int) -> list[int]:
        if wide_ids:
            return [
                2**63 - 1,
                -(2**63),
                *[rng.getrandbits(64) - 2**63 for _ in range(count - 2)],
            ]
        return rng.sample(range(-50, 2 * count), count)

    node_ids = generate_ids(150)
    nodes = [
        (node_id, choice(LABELS), choice(NAMES[:12] + PROJECTS), *choice(COORDINATES))
        + (
            choice(NUMBERS[:6]),
            choice(DATES[:5]),
            choice([None, 100.0, 100.0, 100.0, 1200.5, 0.0, -0.0, NAN]),
        )
        for node_id in node_ids
    ]
    endpoint_ids = [*node_ids, 1001, 1002, 1003]

    def sample_node(label: str) -> int:
        matching_ids = [node[0] for node in nodes if node[1] == label]
        return choice(
            matching_ids if matching_ids and rng.random() < 0.85 else endpoint_ids
        )

    links = [
        (sample_node(src), sample_node(dst), edge_type)
        for src, edge_type, dst in rng.choices(EDGE_PATTERNS, k=260)
    ]
    links += links[:25] + [(src, src, edge_type) for src, _, edge_type in links[:8]]
    edges = [
        (edge_id, *link, choice(HOURS))
        for edge_id, link in zip(generate_ids(len(links)), links)
    ]
    return {"stored_nodes": nodes, "stored_edges": edges}
