"""Small test tables of edge-case rows.

All countries, sources, hosts, values and data quality issues are synthetic.
"""

import gzip
from datetime import date, datetime, timedelta
from itertools import count
from random import Random

_random = Random(7)

# The report dates span a year boundary and the start of daylight saving time.
_DAYS = [date(2020, 12, 10) + timedelta(days=n) for n in range(112)]
_LONG_NAME = "L" * 101
_SOURCES = [
    None,
    "",
    " ",
    "Office ",
    "Office",
    'The "North", office',
    "back\\slash\\",
    "two\r\nlines",
    "区" * 500,
    "\N{MICROBE}" * 500,
    "x" * 501,
    "\t" + "y" * 500 + " ",
]
_INTEGERS = [
    None,
    "",
    " 7 ",
    "+3",
    "-4",
    "007",
    "1,204",
    "<5",
    "12.0",
    "1e3",
    "\t5",
    "5\n",
    "٣",
]
_INTEGERS += ["9223372036854775808", "4000000000", "-"]
_DECIMALS = [
    None,
    "",
    "12.5",
    "-12.5",
    "12.49999999999999999",
    " 3.005 ",
    ".5",
    "5.",
    "1e2",
    "-1",
]
_DECIMALS += ["NaN", "5d", "-0.4", "99999999999999999999"]
_DATES = [
    None,
    "",
    "2021-02-30",
    "2021-1-5",
    " 2021-01-05",
    "2021-01-05 ",
    "05/01/2021",
    "2021",
]
_DATES += ["2021-01-05T10:00", "0000-01-01", "2021-01-05\n"]
_WEEKS = [None, "", "2021-W5", "2021-W00", "2021-W53", "2020-W53", "2020-W54"]
_WEEKS += ["2019-W01", "2021-w05"]
_BANDS = ["Y0_14", "Y15_24", "Y25_49", "Y50_64", "Y65_79", "Y80_MAX"]
_SHARES = [None, "", ": ", ": c", "7.5 P", "100.0 ", "99.995", "12.345 ep", "-3.005"]
_SHARES += ["e1p2.5", "156"]
_BED_INDICATORS = ["hospital", "icu", "hospital_weekly", "icu_weekly", "ICU", None]
_RUN_SECONDS = [None, 0, -5, 0.000001, 1, 90.5, 600]

COUNTRY_ROWS = [
    ("Alpha", "XA", "XAA", "North", "1000000"),
    ("Alpha", "XA", "XAA", "North", "1000000"),
    ("Alpha (old)", "XA", "XAA", "East", " 1200000 "),
    ("Béta, Republic of", "XB", "XAB", None, "5000000000"),
    ("Béta, Republic of", "YB", "XAB", None, "n/a"),
    ("Gamma", "XC", "XAC", "", "0"),
    ("Gamma", "XC", "XBC", "South", "-5"),
    ("Delta", None, "XAD", "unknown", "1000000"),
    ("Epsilon", "XE", None, "South", None),
    (None, "XF", "XAF", "South", "12.0"),
    (_LONG_NAME, "XLL", "XAL", "South", "7"),
    (None, None, None, None, None),
]
_COUNTRY_NAMES = [row[0] for row in COUNTRY_ROWS] + [
    "ALPHA ",
    "Alhpa",
    "Be\u0301ta, Republic of",
    "Gama",
    "",
]
_COUNTRY_NAMES += ["Omega", "Delma"]
_ALPHA2_CODES = [row[1] for row in COUNTRY_ROWS] + ["xa", "XZ", ""]
_ALPHA3_CODES = [row[2] for row in COUNTRY_ROWS] + ["xaa", "XAZ", "XA", ""]


def _maybe_edge_case(default, edge_cases, probability=0.3):
    return _random.choice(edge_cases) if _random.random() < probability else default


def _random_landing_time(report_date: date) -> datetime:
    """Return a landing time, usually the next day, at a window boundary or in the DST gap hour."""
    days = _maybe_edge_case(1, [-2, 0, 2, 7, 8, 30, 31, 70])
    seconds = _random.choice([0, 1082.999999, 1083, 9000, 86399.5])
    return datetime.combine(report_date, datetime.min.time()) + timedelta(days, seconds)


def _add_duplicates(rows: list[tuple]) -> list[tuple]:
    exact_duplicates = _random.sample(rows, len(rows) // 10)
    late_duplicates = [
        (*row[:-1], row[-1] + timedelta(40))
        for row in _random.sample(rows, len(rows) // 10)
    ]
    return _random.sample(
        rows + exact_duplicates + late_duplicates,
        len(rows) + len(exact_duplicates) + len(late_duplicates),
    )


def _make_calendar_rows() -> list[dict]:
    days = [date(2019, 12, 28) + timedelta(n) for n in range(470)]
    rows = [
        {"the_date": d, "the_year": d.year, "week_of_year": d.isocalendar().week}
        for d in days
    ]
    invalid_rows = [
        {"the_year": 2020, "week_of_year": 54},
        {"the_date": date(2021, 6, 1), "the_year": 2021, "week_of_year": 2},
        {"the_date": date(2018, 12, 31)},
        {},
    ]
    return rows[:400] + rows[402:] + rows[380:390] + invalid_rows


def _make_case_rows() -> list[tuple]:
    rows = []
    for code, source in [
        ("XAA", "A1"),
        ("XAA", "A2"),
        ("XAB", "A1"),
        ("XAC", "C1"),
        ("XAD", None),
    ]:
        for day_index, report_date in enumerate(_DAYS):
            cases = _maybe_edge_case(
                day_index + _random.randrange(9), [0, -60, -900, 700], 0.1
            )
            daily_counts = {
                "cases": 3 if code == "XAC" else cases,
                "deaths": day_index % 3,
            }
            for indicator, daily_count in daily_counts.items():
                if _random.random() < 0.93:
                    row = (
                        "Alpha",
                        code,
                        "North",
                        "10",
                        indicator,
                        str(daily_count),
                        str(report_date),
                    )
                    rows.append(
                        (*row, "1.5", source, _random_landing_time(report_date))
                    )
    for _ in range(500):
        report_date = _random.choice(_DAYS[15:25])
        location = (
            _random.choice(_COUNTRY_NAMES),
            _random.choice(_ALPHA3_CODES),
            _maybe_edge_case("North", [None, ""]),
        )
        indicator = _random.choice(
            ["cases", "cases", "deaths", "deaths", "Cases", "tests", None]
        )
        metrics = (
            _maybe_edge_case("10", _INTEGERS),
            indicator,
            _maybe_edge_case("2", _INTEGERS),
        )
        date_and_rate = (
            _maybe_edge_case(str(report_date), _DATES),
            _maybe_edge_case("1", _DECIMALS),
        )
        rows.append(
            (
                *location,
                *metrics,
                *date_and_rate,
                _random.choice(_SOURCES),
                _random_landing_time(report_date),
            )
        )
    return _add_duplicates(rows) + [(None,) * 9 + (datetime(2021, 3, 14, 2, 30),)]


def _make_hospital_rows() -> list[tuple]:
    rows = []
    for country, source in [
        ("Alpha", "H1"),
        ("Alpha (old)", "H1"),
        ("Delta", "H2"),
        ("Gamma", ""),
    ]:
        for day_index, report_date in enumerate(_DAYS):
            beds = 9 if country == "Delta" else 40 + day_index % 11
            for indicator, value in [
                ("hospital", beds),
                ("icu", _random.choice([-1, 0, 4, 5])),
            ]:
                num_reports = (
                    1 if country == "Delta" else _maybe_edge_case(1, [0, 0, 0, 2], 0.5)
                )
                for revision in range(num_reports):
                    row = (
                        country,
                        indicator,
                        str(report_date),
                        None,
                        f"{value + revision}.0",
                        source,
                    )
                    rows.append((*row, None, _random_landing_time(report_date)))
    complete_series = [row for row in rows if row[0] == "Delta"]
    rows = [row for row in rows if row[0] != "Delta"]
    for _ in range(600):
        report_date = _random.choice(_DAYS[18:24])
        country = _random.choice([name for name in _COUNTRY_NAMES if name != "Delta"])
        indicator = _random.choice(_BED_INDICATORS)
        period = (
            _maybe_edge_case(str(report_date), _DATES),
            _maybe_edge_case("2021-W02", _WEEKS),
        )
        source_and_url = (
            _random.choice(_SOURCES),
            _maybe_edge_case(None, ["u" * 2100, " ", "#top"]),
        )
        value = _maybe_edge_case("6", _DECIMALS, 0.6)
        rows.append(
            (
                country,
                indicator,
                *period,
                value,
                *source_and_url,
                _random_landing_time(report_date),
            )
        )
    return (
        complete_series
        + _add_duplicates(rows)
        + [(None,) * 7 + (datetime(2021, 1, 1),)]
    )


def _make_testing_rows() -> list[tuple]:
    rates = [None, 0.0, 5.009, 5.02, 1e-7, float("nan"), float("inf"), float("-inf")]
    rows = []
    for _ in range(600):
        report_date = _random.choice(_DAYS[10:40])
        location = (
            _maybe_edge_case("Alpha", _COUNTRY_NAMES),
            _maybe_edge_case("XA", _ALPHA2_CODES, 0.6),
        )
        week = _maybe_edge_case(report_date.strftime("%G-W%V"), _WEEKS)
        counts = [
            _maybe_edge_case(default, [None, 0, -3, 23, 2**40])
            for default in (10, 200, 1_000_000)
        ]
        reported_rates = (_maybe_edge_case(20.0, rates), _maybe_edge_case(5.0, rates))
        source = _maybe_edge_case(_random.choice(["Lab", None]), _SOURCES)
        rows.append(
            (
                *location,
                week,
                *counts,
                *reported_rates,
                source,
                _random_landing_time(report_date),
            )
        )
    return _add_duplicates(rows)


def _make_population_rows() -> list[tuple]:
    areas = ["XA", "XB", "XC", "XF", "XZ", "XLL", " XA", "", "区区", "XZ1"]
    areas += [
        f"{country}{region_index}"
        for country in ("XA", "XB")
        for region_index in range(12)
    ]
    keys = [f"PC_{band},{area}" for area in areas for band in _BANDS]
    keys += _random.sample(keys, 8) + [
        None,
        "",
        "PC_Y0_14",
        ",XA",
        "PC_,XE",
        "PC_PC_Y0_14,XA,old",
    ]
    keys += ["PC_TOTAL,YB", "PC_total,XA", "AREA_CODE,XA", "a.b`c d,XB", 'a"\tb,XB']
    valid_shares = ["16.7 ", "16.6 p", "16.75 ", "16.9 "]
    return [
        (
            key,
            *[
                _maybe_edge_case(_random.choice(valid_shares), _SHARES, 0.06)
                for _ in range(6)
            ],
        )
        for key in keys
    ]


def make_population_file(
    lines: list[str], years: tuple[str, ...] = ("2018 ", "2019 ")
) -> bytes:
    """Return a gzipped population TSV file with a header and the given lines."""
    header = "\t".join(["indic_de,geo\\time", *years])
    return gzip.compress("\n".join([header, *lines]).encode(), mtime=0)


def _make_upload_rows() -> list[tuple]:
    def make_snapshot(areas: list[str]) -> bytes:
        keys = [
            f"PC_{band},{area}"
            for area in areas
            for band in _BANDS
            if _random.random() < 0.9
        ]
        values = ["1.5 ", "1.5", "2.5 p", ": ", ""]
        lines = [
            "\t".join([key, *_random.choices(values, k=2)]) for key in keys + keys[:2]
        ]
        years = _random.choice([("2018 ", "2019 "), (" 2019", "2018 ")])
        return make_population_file(
            [*lines, "", "PC_Y0_14,XE", "\t1\t2", "no comma\t1\t1", ""], years
        )

    uploads = [
        *[("countries.tsv.gz", make_snapshot(["XA", "XB", "XC"])) for _ in range(6)],
        ("countries.tsv.gz", make_snapshot(["XA"])[:-4]),
        ("countries.tsv", make_snapshot(["XA"])),
        ("regions é.tsv.gz", make_snapshot(["XF", "XA1"])),
        ("regions é.tsv.gz", make_population_file(["PC_Y0_14,XA1\t3.0"], ("2017 ",))),
        (
            "regions é.tsv.gz",
            make_snapshot(["XA1"]) + gzip.compress(b"PC_Y0_14,XA2\t1\t1\n", mtime=0),
        ),
        ("../outside.gz.gz", make_snapshot(["XB"])),
        ("nothing.gz", gzip.compress(b"", mtime=0)),
        *[
            ("damaged.gz", content)
            for content in (None, b"", b"plain", make_snapshot(["XA"]) + b"junk")
        ],
    ]
    upload_ids = _random.sample(range(100), len(uploads))
    return [
        (
            upload_ids[index],
            name,
            datetime(2021, 3, 1) + timedelta(hours=15 * (index // 2)),
            content,
        )
        for index, (name, content) in enumerate(uploads)
    ]


_CASES_HEADER = "country,country_code,continent,population,indicator,daily_count,date,rate_14_day,source"
_HOSPITAL_HEADER = "country,indicator,date,year_week,value,source,url"
_RESPONSE_BODIES = {
    "cases_deaths/1.csv": (
        f"\ufeff\r\n{_CASES_HEADER}\r\nAlpha,XAA,N,1,cases, 5 ,2021-01-01,,a\r\n\r\n"
        '"Béta, Republic of",XAB,N,1,deaths,-2,2021-01-01,,"say \\"b\\", \\\\"\r\n'
        f"{_LONG_NAME},XAA,N,1,cases,9,2021-01-01,,a\r\n"
        "Long,XAL,N,1,cases,4,2021-01-02,,a,extra\r\n"
        "Alpha,XAD,N,1,cases,n/a,2021-01-01,,a\r\nAlpha,XAA,N,1,cases,1,2021-02-30"
    ),
    "cases_deaths/2.csv": (
        'date,"daily_count",indicator,country_code,date\n2021-01-01,7,cases,XAA,x\n'
    ),
    "cases_deaths/3.csv": f"{_CASES_HEADER}\nAlpha,XAA,N,1,cases,1000,2021-01-03,,a\n",
    "cases_deaths/page.csv": "\n \t<html></html>",
    "cases_deaths/empty.csv": "",
    "cases_deaths/null.csv": None,
    "hospital_admissions/1.csv": (
        f"{_HOSPITAL_HEADER}\n{_HOSPITAL_HEADER}\n \n,,,,,,\n"
        'Alpha ,icu,"",,"1,5", s ,u,more\nAlpha\n'
    ),
    "hospital_admissions/2.csv": "url,source,value,year_week,date,indicator,country\n1,2,3,4,5,6,7",
    "hospital_admissions/3 é.csv": "Country,,value,value\n\n\na,b,c,d\na,b,c,d\n",
    "hospital_admissions/testing/4.csv": f"{_HOSPITAL_HEADER}\n1,2,3,4,5,6,7\n",
    "testing/1.csv": 'a,b\nAlpha,XA,2021-W01,12.0,+5,9223372036854775808,1e3,5d,"l,ab"\nx,,,?,7\n',
    "testing/2.csv": "\ufeff\n\r\n",
    "measures/1.csv": "a,b\n1\n1,2,3\n",
}
HOST = "https://feeds.health.example"


def _make_response_rows() -> list[tuple]:
    ok_responses = [
        (f"{HOST}/{path}", 200, None, body) for path, body in _RESPONSE_BODIES.items()
    ]
    return [*ok_responses, (f"{HOST}/testing/gone.csv", 404, "text/csv", "a\n1")]


def _make_manifest_rows() -> list[tuple]:
    entries = [
        (_random.choice([None, HOST, f"{HOST}//"]), f"//{path}", path)
        for path in _RESPONSE_BODIES
    ]
    entries += [
        (None, "cases_deaths/2.csv", "cases_deaths/3.csv"),
        (None, "cases_deaths/page.csv", "cases_deaths/1.csv"),
        (None, "cases_deaths/2.csv", "cases_deaths/year=2021/données [1] 100%.csv"),
        (None, "cases_deaths/2.csv", "cases_deaths_old/2.csv"),
        (None, "testing/gone.csv", "testing/gone.csv"),
        ("https://other.example", "testing/1.csv", "testing/other.csv"),
        (None, None, "testing/nowhere.csv"),
    ]
    unsafe_paths = [
        None,
        "",
        "/absolute.csv",
        "testing/",
        "a//b",
        "./a",
        "a/../../b",
        "..",
    ]
    entries += [(None, "measures/1.csv", sink) for sink in unsafe_paths]
    return [(entry_id, *entry) for entry_id, entry in enumerate(entries, 1)]


def _make_trigger_rows() -> list[tuple]:
    day = 86_400
    start = datetime(2021, 3, 5, 2, 30)
    end = datetime(2021, 3, 21, 2, 30)
    delayed_start = start + timedelta(seconds=1083)
    # Each spec is (id, source, parent, start, window, offset).
    specs = [
        (1, "A1", None, start, day, 77),
        (2, "A1", None, datetime(2020, 12, 1), 9 * day, None),
        (3, None, None, start, day, None),
        (4, "A2", 1, start, day, None),
        (5, None, 1, delayed_start, day, -1083),
        (6, None, 1, delayed_start, day, 0),
        (7, None, 4, start, 7 * day, -7 * day),
        (8, None, 1, start + timedelta(microseconds=1), day, 0),
        (9, None, 1, start, 0, 0),
        (10, "C1", None, start, -day, None),
        (11, None, 10, end + timedelta(days=2), day, 0),
        (12, None, 10, start, day, 0),
        # An orphaned trigger whose parent was deleted, and its downstream dependent.
        (20, None, 999, start, day, 0),
        (21, None, 20, start, day, -day),
        # Dependency cycles: self-dependencies on the previous window and on the same window,
        # and three-trigger cycles with and without a net offset.
        (30, None, 30, start, day, -day),
        (31, None, 30, start, 2 * day, 0),
        (32, None, 31, start, day, 0),
        (33, None, 33, start, day, 0),
        (40, None, 41, start, day, day),
        (41, None, 42, start, day, -day),
        (42, None, 40, start, day, 0),
        (43, None, 42, start, day, 0),
        (50, None, 51, start, day, -day),
        (51, None, 52, start, day, -day),
        (52, None, 50, start, day, 0),
    ]
    chain = [3, *_random.sample(range(100, 200), 19)]
    for parent, child in zip(chain, chain[1:]):
        specs.append((child, None, parent, start, day, _maybe_edge_case(0, [-day])))
    return [
        (
            trigger_id,
            f"trigger {trigger_id}",
            source,
            parent,
            trigger_start,
            end,
            window,
            offset,
        )
        for trigger_id, source, parent, trigger_start, window, offset in specs
    ]


def _make_run_rows(triggers: list[tuple]) -> list[tuple]:
    statuses = ["succeeded"] * 4 + [
        "failed",
        "failed",
        "cancelled",
        "running",
        "Succeeded",
    ]
    deleted_trigger = (999, None, None, None, triggers[0][4], None, 86_400, None)
    run_ids, rows = count(), []
    for trigger_id, _, _, _, trigger_start, _, window_seconds, _ in [
        *triggers,
        deleted_trigger,
    ]:
        window_size = timedelta(seconds=max(window_seconds, 86_400))
        for window_index in range(-1, 18):
            window_start = (
                trigger_start
                + window_index * window_size
                + _maybe_edge_case(timedelta(), [timedelta(hours=5)], 0.05)
            )
            for _ in range(_random.choice([0, 1, 1, 1, 3])):
                window_end = window_start + _maybe_edge_case(
                    window_size, [timedelta(), -window_size, 3 * window_size], 0.1
                )
                started_at = window_start + timedelta(_random.choice([1, 2]))
                run_id = next(run_ids)
                status = _random.choice(statuses)
                duration = (
                    _RUN_SECONDS[run_id % len(_RUN_SECONDS)] if run_id else 200_000
                )
                ended_at = (
                    None
                    if duration is None
                    else started_at + timedelta(seconds=duration)
                )
                rows.append(
                    (
                        run_id,
                        trigger_id,
                        window_start,
                        window_end,
                        status,
                        started_at,
                        ended_at,
                    )
                )
    return rows


_TRIGGERS = _make_trigger_rows()

EDGE_CASE_ROWS = {
    "dim_country": COUNTRY_ROWS,
    "dim_date": _make_calendar_rows(),
    "raw_cases_deaths": _make_case_rows(),
    "raw_hospital": _make_hospital_rows(),
    "raw_testing": _make_testing_rows(),
    "raw_population": _make_population_rows(),
    "population_uploads": _make_upload_rows(),
    "source_files": _make_response_rows(),
    "file_manifest": _make_manifest_rows(),
    "window_triggers": _TRIGGERS,
    "window_runs": _make_run_rows(_TRIGGERS),
}
