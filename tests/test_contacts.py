"""People, mailings, links and table files against plain Python."""

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import pytest

from visitlake.operators import contacts, logs
from visitlake.plans import reports

FOLDERS = ("sf0.001", "odd")


def person(email):
    return (email or "").strip(" ").lower()


def sent(rows):
    """Visits by person and send time."""
    found = defaultdict(lambda: defaultdict(list))
    for r in rows:
        if person(r.email) and r.fecha_envio:
            found[person(r.email)][r.fecha_envio].append(r)
    return found


def left(r):
    return (r.baja or "").strip(" ").lower() in ("si", "sí")


def profile(own):
    visits = [r for day in own.values() for r in day]
    opened = [day for day, rows in own.items() if any(r.fecha_open for r in rows)]
    seen = Counter(p for rows in own.values() for p in {r.plataformas.lower() for r in rows if r.plataformas not in (None, "-")})
    return (len({r.email for r in visits}), len(own), len(opened), sum(not opened or day > max(opened) for day in own),
            max((r.fecha_open for r in visits if r.fecha_open), default=None),
            min(seen, key=lambda p: (-seen[p], p.encode())) if seen else None,
            any(r.jk == "HARD" for r in visits), any(map(left, visits)))


def by_key(df, size=1):
    rows = [tuple(r) for r in df.collect()]
    found = {r[:size]: r[size:] for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("folder", FOLDERS)
def test_people_and_mailings(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    people = sent(reports.visits(spark, d).collect())
    assert by_key(reports.contact_profile(spark, d)) == {(p,): profile(own) for p, own in people.items()}

    late, pressure = {}, defaultdict(lambda: [0, 0])
    for p, own in people.items():
        gone = min((day for day, rows in own.items() if any(map(left, rows))), default=None)
        after = [day for day in own if gone and day > gone]
        if after:
            late[p,] = (gone, len(after), max(after))
        for day, rows in own.items():
            before = sum(dt.timedelta(0) < day - other <= dt.timedelta(days=7) for other in own)
            pressure[before,][0] += 1
            pressure[before,][1] += any(r.fecha_open for r in rows)
    assert late
    assert by_key(reports.mailed_after_unsubscribe(spark, d)) == late
    assert by_key(reports.mailing_pressure(spark, d)) == {k: (n, opened, opened / n) for k, (n, opened) in pressure.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_links(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    found = defaultdict(list)
    for r in reports.visits(spark, d).collect():
        links = {part.strip(" ") for part in (r.links or "").split(";")} - {"-"}
        for page in {link.split("?")[0].split("&")[0].split("#")[0] for link in links} - {""}:
            found[page].append(r)
    clicks = lambda rows: [r.fecha_click for r in rows if r.fecha_click]
    want = {(page,): (len(rows), len({person(r.email) for r in rows} - {""}), min(clicks(rows), default=None), max(clicks(rows), default=None))
            for page, rows in found.items()}
    assert want and by_key(reports.link_performance(spark, d)) == want


def test_links_are_cut_at_parameters_and_counted_once(spark):
    # Made-up links.
    rows = [("A@x.es ", None, " http://x/a?u=1;http://x/a#top;-; ;?q"), ("a@x.es", None, "http://x/a&b=2"), (None, None, "http://X/a"), ("b@x.es", None, None)]
    visits = spark.createDataFrame(rows, "email string, fecha_click timestamp, links string")
    assert by_key(contacts.link_performance(visits)) == {("http://x/a",): (2, 1, None, None), ("http://X/a",): (1, 0, None, None)}


def loss(pairs):
    return -sum(math.log(p if opened else 1 - p) for opened, p in pairs) / len(pairs)


def test_forecast_on_reports(spark, data_root, root):
    d = f"{data_root}/sf0.01"
    cutoff = dt.datetime(2024, 6, 30)
    people = sent(reports.visits(spark, d).collect())
    got = by_key(reports.open_forecast(spark, d, root=root), 2)
    assert {k: v[0] for k, v in got.items()} == {
        (p, day): any(r.fecha_open for r in rows) for p, own in people.items() for day, rows in own.items() if day >= cutoff}
    earlier = [any(r.fecha_open and r.fecha_open < cutoff for r in rows) for own in people.values() for day, rows in own.items() if day < cutoff]
    share = sum(earlier) / len(earlier)
    assert all(0 < p < 1 for _, p in got.values())
    assert loss(got.values()) <= 1.02 * loss([(opened, share) for opened, _ in got.values()])


@pytest.mark.parametrize("differ", [False, True])
def test_forecast_learns_how_much_people_differ(spark, differ):
    """Made-up mailings: 300 people with 10 earlier mailings each, and one with 200."""
    start = dt.datetime(2024, 1, 1)
    chance = lambda who: (0.02, 0.1, 0.7)[who % 3] if differ else 0.1
    draw = lambda who, i: hash((who, i, 7)) % 9973 / 9973
    rows = [(f"p{who}", start + dt.timedelta(days=i / 8), start + dt.timedelta(days=i / 8) if draw(who, i) < chance(who) else None)
            for who in range(300) for i in [*range(10), *range(1000, 1010)]]
    rows += [("often", start + dt.timedelta(hours=i), start + dt.timedelta(hours=i) if i % 10 else None) for i in [*range(200), 3000]]
    sent = spark.createDataFrame(rows, "email string, fecha_envio timestamp, primera_apertura timestamp")
    got = contacts.open_forecast(sent, dt.date(2024, 2, 1)).collect()
    assert len(got) == 3001
    assert abs(next(r.probabilidad for r in got if r.email == "often") - 0.9) < 0.1
    earlier = [r[2] is not None for r in rows if r[1] < dt.datetime(2024, 2, 1)]
    constant = loss([(r.abierto, sum(earlier) / len(earlier)) for r in got])
    assert loss([(r.abierto, r.probabilidad) for r in got]) < (0.8 if differ else 1.02) * constant
    nothing = contacts.open_forecast(sent, dt.date(2023, 1, 1))
    assert nothing.where("probabilidad IS NULL").count() == len(rows)


def file_versions(rows):
    """Replays every table's log version by version."""
    records = defaultdict(list)
    for table, log_file, line, value in sorted(set(rows)):
        try:
            record = json.loads(value)
        except ValueError:
            continue
        records[table, int(log_file.split(".")[0])].append(record)
    there, found = {}, {}
    for (table, version), own in sorted(records.items(), key=lambda item: item[0]):
        for r in own:
            if "remove" in r and (entered := there.pop((table, r["remove"]["path"]), None)) is not None:
                found[table, r["remove"]["path"], entered][0] = version
        for r in own:
            if "add" in r and (table, r["add"]["path"]) not in there:
                there[table, r["add"]["path"]] = version
                try:
                    count = json.loads(r["add"].get("stats") or "{}").get("numRecords")
                except ValueError:
                    count = None
                found[table, r["add"]["path"], version] = [None, r["add"].get("size"), count]
    return {key: tuple(value) for key, value in found.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_table_files(spark, data_root, folder, root):
    d = f"{data_root}/{folder}"
    rows = [tuple(r) for r in reports.read_table(spark, d, "commit_log").select("table_path", "log_file", "line_no", "value").collect()]
    want = file_versions(rows)
    assert want and by_key(reports.table_file_versions(spark, d, root=root), 3) == want


def test_files_that_come_and_go(spark):
    # Made-up log: added twice, replaced within a version, removed, removed again, a broken line.
    add = lambda path, size: json.dumps({"add": {"path": path, "size": size, "stats": json.dumps({"numRecords": size * 2})}})
    remove = json.dumps({"remove": {"path": "a"}})
    lines = [(0, 2, add("a", 9)), (0, 1, add("a", 1)), (1, 1, add("a", 2)), (2, 1, add("a", 3)), (2, 2, remove), (3, 1, remove),
             (4, 1, remove), (5, 1, add("a", 5)), (6, 1, remove[:-3]), (6, 1, remove[:-3])]
    rows = [("t", f"{v:020d}.json", line, value) for v, line, value in lines]
    log = spark.createDataFrame(rows, "table_path string, log_file string, line_no int, value string")
    want = {("t", "a", 0): (2, 1, 2), ("t", "a", 2): (3, 3, 6), ("t", "a", 5): (None, 5, 10)}
    assert file_versions(rows) == want
    assert by_key(logs.table_file_versions(log), 3) == want
    assert [tuple(r) for r in logs.unreadable_versions(log).collect()] == [("t", 6, 1)]
