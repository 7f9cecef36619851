"""Small, fully synthetic test tables with a known signal and a range of data quality issues.

They include nulls, NaN and infinities, duplicate rows and keys, tied counts, inconsistent
spellings, ids that exceed 32 bits, and skewed keys that account for a third of the rows.
"""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from rowcast.sources import tables
from tests.support.tables import write_table

LARGE_ID_OFFSET = 5_000_000_000
NON_FINITE_VALUES = (None, math.nan, math.inf, -math.inf)
# The last two sort one way by code point and the other way by UTF-16 code unit.
EDGE_CASE_STRINGS = ("", " US", "gb", "it's \\ `odd`", "日本", "～", "\U0001f600")
COUNTRIES = ("US",) * 6 + ("IN",) * 3 + ("GB", "UNKNOWN", "DE", "EL", "GR", "BR")


def write_all_tables(folder: Path) -> None:
    builders = {
        "gym_competitors": _generate_competitors,
        "free_trials": _generate_trials,
        "houses": _houses,
        "chapter_views": _generate_observations,
        "course_views": _generate_views,
        "export_files": _files,
    }
    for table in tables.ALL_TABLES:
        write_table(folder, table, builders[table.name](random.Random(7)))


def _inject_missing_values(
    row: list, chance: random.Random, start_index: int = 1, rate: float = 0.015
) -> list:
    for index in range(start_index, len(row)):
        if chance.random() < rate:
            row[index] = (
                chance.choice(NON_FINITE_VALUES)
                if isinstance(row[index], float)
                else None
            )
    return row


def _random_date(chance: random.Random) -> date:
    return date(2023, 11, 1) + timedelta(chance.randrange(150))


def _generate_competitors(chance: random.Random) -> list[list]:
    rows = []
    for _ in range(300):
        gender = chance.choice("MMMMFFFX")
        age = chance.randint(18, 60)
        weight = chance.randint(55, 80) + 15 * (gender == "M")
        reps = round(30 + weight / 2 - age / 2 + chance.gauss(0, 2))
        rows.append(
            _inject_missing_values(
                [gender, age, chance.randint(155, 195), weight, reps], chance, 0
            )
        )
    rows += [[text, 30, 170, 70, 50] for text in ("", "F ", "f")] + [
        ["M", 25, 70, 900, 0]
    ]
    rows = [["M", 25, 180, 80, 57]] * 150 + rows
    return [[LARGE_ID_OFFSET + 3 * index, *row] for index, row in enumerate(rows)][::-1]


def _generate_trials(chance: random.Random) -> list[list]:
    rows = []
    for index in range(900):
        country = chance.choice(COUNTRIES * 4 + EDGE_CASE_STRINGS)
        period = chance.choice((1, 1, 6, 12))
        seconds = chance.choice((0, 1, 1)) * chance.randrange(20_000)
        converted = (seconds > 9_000 or (period > 1 and country != "IN")) != (
            chance.random() < 0.08
        )
        payments = chance.randint(1, 9) if converted else chance.choice((0, 0, 0, -1))
        row = [
            LARGE_ID_OFFSET + index,
            country,
            period,
            payments,
            chance.randrange(40),
            seconds,
        ]
        rows.append(_inject_missing_values(row, chance))
    return [*rows, [-5, "US", 1, 2, 3, 2**31 - 1], [0, None, None, None, None, None]]


def _houses(chance: random.Random) -> list[list]:
    rows = []
    for index in range(700):
        zipcode = chance.choice(
            (9_900,) * 4 + (10_001, 10_002, 10_003, 10_004, 10_005, 10_006)
        )
        if index % 25 == 0:
            zipcode = 20_000 + index
        bedrooms = chance.randint(1, 6)
        grade = chance.randint(7, 11)
        area = chance.randint(600, 4_000)
        # One zip code has a constant feature, and another has two perfectly collinear features.
        floors = 1.0 if zipcode == 10_005 else chance.choice((1.0, 1.5, 2.0))
        bathrooms = (
            bedrooms / 2 + 0.25 if zipcode == 10_006 else chance.randint(2, 14) / 4
        )
        price = (
            150.1 * area
            + 20_000 * grade
            + 9_000 * (zipcode % 7)
            + chance.gauss(0, 30_000)
        )
        row = [
            LARGE_ID_OFFSET + chance.randrange(650),
            _random_date(chance),
            price,
            bedrooms,
            bathrooms,
            area,
        ]
        row += [
            chance.randint(2_000, 9_000),
            floors,
            0,
            chance.randrange(5),
            chance.randint(1, 5),
        ]
        row += [
            grade,
            area - chance.randrange(500),
            chance.randint(1900, 2020),
            0,
            zipcode,
        ]
        row += [
            47.5 + zipcode % 7 / 50 + chance.gauss(0, 0.01),
            -122.2 + chance.gauss(0, 0.01),
        ]
        rows.append(
            _inject_missing_values([*row, area + chance.randrange(400), 5_000], chance)
        )
    vacant_lot = [
        1,
        date(2020, 1, 5),
        1.0,
        0,
        0.0,
        0,
        900,
        1.0,
        0,
        0,
        1,
        7,
        0,
        1990,
        0,
        9_900,
    ]
    return [*rows, *rows[:20], [*vacant_lot, 47.5, -122.2, 800, 5_000]]


def _generate_observations(chance: random.Random) -> list[list]:
    rows = []
    for index in range(1_200):
        is_cancelled = chance.random() < 0.2
        prev_views = max(0, chance.randint(-6, 14))
        method = chance.choice(
            ("CARD",) * 5 + ("WALLET", "WALLET", "INVOICE, NET 30", "card")
        )
        views = max(
            0, round(0.7 * prev_views + 2 * (method == "WALLET") + chance.gauss(-2, 3))
        )
        row = [
            LARGE_ID_OFFSET + index,
            _random_date(chance),
            is_cancelled,
            method,
            chance.choice(COUNTRIES),
        ]
        row += [
            chance.choice((1, 1, 3, 12)),
            chance.choice((1, None)),
            chance.randrange(40),
        ]
        row += [prev_views + chance.randrange(90), prev_views or None]
        row += [None if is_cancelled else views or chance.choice((0, -1))]
        rows.append(_inject_missing_values(row, chance))
    for index, text in enumerate(EDGE_CASE_STRINGS):
        rows.append(
            [index, date(2024, 6, 1), False, "x" * 1_300, text, 6, 1, 2, 30, index, 4]
        )
    return rows + rows[:30]


def _generate_views(chance: random.Random) -> list[list]:
    """Generate views where matching user/course parity and higher course numbers boost watch time."""
    rows = []
    for user in range(260):
        for course in [0, *chance.sample(range(1, 24), chance.randint(0, 16))]:
            watch_ratio = (
                0.1
                + course / 60
                + 0.45 * (user % 2 == course % 2)
                + chance.gauss(0, 0.04)
            )
            timestamp = datetime(2024, 3, 31) + timedelta(hours=chance.randrange(4))
            rows.append(
                [
                    LARGE_ID_OFFSET + user,
                    LARGE_ID_OFFSET * (course % 2) + course,
                    round(watch_ratio, 3),
                    timestamp,
                ]
            )
    repeat_views = [
        [
            user,
            course,
            watch_ratio / 1.1,
            timestamp + timedelta(hours=chance.randint(-1, 1)),
        ]
        for user, course, watch_ratio, timestamp in rows[:200]
    ]
    hot_key_views = [[-7, *chance.choice(rows)[1:]] for _ in range(len(rows) // 2)]
    zero_variance_views = [
        [LARGE_ID_OFFSET + user, 99, 0.1, None] for user in range(30)
    ]
    single_viewer_views = [[user, 100 + user, 0.0, None] for user in range(12)]
    rows += repeat_views + hot_key_views + zero_variance_views + single_viewer_views
    return [
        _inject_missing_values(list(row), chance, 0, 0.01) for row in rows + rows[:50]
    ]


def _files(chance: random.Random) -> list[list]:
    header = ",".join(tables.CHAPTER_VIEWS.columns)
    valid_records = [
        '5000000001,2024-02-29,false,"INVOICE, NET 30",US,1,1,15,29,1,',
        '+2,2023-01-04,TRUE,"said ""no"", twice", gb ,012,,-1,2147483647,10,10',
        '"3","",fAlSe,"",日本,1,1,1,1,1,1',
        ",,,,,,,,,,",
    ]
    # Each of these records has exactly one deliberate defect.
    corrupt_records = [
        "4,2023-02-30,false,CARD,US,1,1,1,1,1,1",
        "5,2023-1-4,false,CARD,US,1,1,1,1,1,1",
        "6,2023-01-04,yes,CARD,US,1,1,1,1,1,1",
        "7,2023-01-04,false,CARD,US,1,1,12.5,1,1,1",
        "8,2023-01-04,false,CARD,US,1,1,1,2147483648,1,1",
        "9,2023-01-04,false,CARD,US,1,1,1,1, 1,1",
        "10,2023-01-04,false,CARD,US,1,1,1,1,1,n/a",
        "99999999999999999999,2023-01-04,false,CARD,US,1,1,1,1,1,1",
        "11,2023-01-04,false,CARD,US,1,1,1,1,1",
        "12,2023-01-04,false,CARD,US,1,1,1,1,1,1,",
        " ",
    ]
    mixed_csv = "\r\n".join(
        ["", header, *valid_records, "", *corrupt_records, valid_records[0]]
    )
    timestamp_csv = 'a,"b,c",d,e,f,g\n1,2024-01-01,NaN,,True,2024-01-01 24:00:00\n'
    timestamp_csv += (
        "-3000000000,2024-01-01 23:59:59,-1.5e-3,,FALSE,2024-01-01\nshort\n"
    )
    files = [
        ("chapter_views", "a.csv", ""),
        ("chapter_views", "b.csv", mixed_csv),
        ("chapter_views", "c.csv", mixed_csv),
        ("chapter_views", "d.csv", "\n".join([header.upper(), *valid_records, ""])),
        ("chapter_views", "e.csv", header),
        ("chapter_views", "f.csv", header),
        ("chapter_views", "g.CSV", mixed_csv),
        ("chapter_views", "h.csv.tmp", mixed_csv),
        ("other", "i.csv", "\n\r\n"),
        ("other", "j.csv", timestamp_csv),
        ("other", "k.csv", mixed_csv),
        ("only_headers", "l.csv", "x,y\n"),
        ("only_empty", "m.csv", ""),
    ]
    chance.shuffle(files)
    return [[name, folder, datetime(2024, 1, 1), text] for folder, name, text in files]
