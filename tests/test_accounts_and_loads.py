"""Batch loads, change-log reports, occupancy, completion and cleaning accounts against plain Python."""

import csv
import datetime as dt
import glob
import re
from collections import Counter, defaultdict
from itertools import groupby

from tableprep.plans import feed, gym, gym_occupancy, layoffs, layoffs_book, member_changes, members, new_members
from tableprep.schemas import GYM_MEMBER_COLUMNS, LAYOFF_COLUMNS
from tests.conftest import assert_same_bag, rows_of


def test_new_members_are_added_once_and_refused_with_every_reason(spark, odd_dir, scratch):
    run = f"{scratch}/load"
    got = new_members.gym_new_members_load(spark, odd_dir, run).collect()
    export = gym.load_gym(spark, odd_dir)
    loaded = {}
    for spec in gym.TARGETS:
        ids = Counter(r[0] for r in export.select("id").collect())
        rows = gym.BUILDERS[spec.name](export)
        fine = rows.where(" and ".join(["true", *[f"not ({broken(r)})" for r in spec.rules]]))
        loaded[spec.name] = {r.ID for r in fine.collect() if r.ID is not None and ids[r.ID] == 1}
    batch = members.load_changes(spark, odd_dir).where("op = 'upsert'")
    copies = Counter(r.id for r in batch.select("id").collect())
    expected = []
    for spec in gym.TARGETS:
        test = " or ".join(["false", *[broken(r) for r in spec.rules if r.column != "ID"]])
        for r in gym.BUILDERS[spec.name](batch, "change_id").selectExpr("change_id", "ID", f"{test} as bad").collect():
            holds = [("null_id", r.ID is None), ("repeated_id", r.ID is not None and copies[r.ID] > 1),
                     ("loaded_id", r.ID in loaded[spec.name]), ("column_rule", r.bad)]
            expected.append((spec.name, r.change_id, r.ID, tuple(n for n, h in holds if h)))
    assert_same_bag([(r.table_name, r.change_id, r.ID, tuple(r.reasons)) for r in got], expected)
    added = Counter(r.table_name for r in got if not r.reasons)
    assert set(added) == {s.name for s in gym.TARGETS}
    for _ in range(2):
        for spec in gym.TARGETS:
            table = new_members.read_written(spark, f"{run}/{spec.name}")
            assert table.count() == table.select("ID").distinct().count() == len(loaded[spec.name]) + added[spec.name]
        assert new_members.load_batch(batch.drop("op", "changed_at"), "change_id", run).where("size(reasons) = 0").isEmpty()


def broken(rule) -> str:
    c = rule.column
    return {"not_null": lambda: f"{c} is null", "max_length": lambda: f"coalesce(char_length({c}) > {rule.limit[0]}, false)",
            "range": lambda: f"coalesce({c} not between {rule.limit[0]} and {rule.limit[1]}, false)"}[rule.rule]()


def test_change_conflicts(spark, odd_dir):
    changes = [r for r in members.load_changes(spark, odd_dir).collect() if r.id is not None]
    sets, winner = defaultdict(list), {}
    for r in changes:
        sets[r.id, r.changed_at].append(r)
        winner[r.id] = max(winner.get(r.id, (r.changed_at, r.change_id)), (r.changed_at, r.change_id))
    expected = []
    for (id_, at), rows in sets.items():
        differs = tuple(c for c in ["op", *GYM_MEMBER_COLUMNS] if len({r[c] for r in rows}) > 1)
        best = max(r.change_id for r in rows)
        for r in rows if differs else []:
            outcome = "overruled" if r.change_id != best else "applied" if winner[id_][1] == best else "outdated"
            expected.append((r.change_id, id_, at, r.op, differs, best, outcome))
    assert expected
    assert_same_bag(rows_of(member_changes.gym_changes_conflicts(spark, odd_dir)), expected)


def test_membership_flow_follows_the_history(spark, odd_dir):
    history = sorted(members.member_history(spark, odd_dir).select("ID", "version", "op", "valid_from", "subscription_type").collect(), key=lambda r: (r.ID, r.version))
    moments = [r.valid_from for r in history if r.valid_from]
    month, last, months = min(moments).date().replace(day=1), max(moments).date().replace(day=1), []
    while month <= last:
        months.append(month)
        month = (month + dt.timedelta(32)).replace(day=1)
    flow = defaultdict(Counter)
    for _, versions in groupby(history, key=lambda r: r.ID):
        versions = list(versions)

        def held(day):  # (subscription type,) at the day's start, None if not a member
            seen = [v for v in versions if v.valid_from is None or v.valid_from < dt.datetime(day.year, day.month, 1)]
            return (seen[-1].subscription_type,) if seen and seen[-1].op != "delete" else None

        for m in months:
            a, b = held(m), held((m + dt.timedelta(32)).replace(day=1))
            if a:
                flow[m, a[0]].update({"start": 1, "left": b is None, "out": b is not None and a != b})
            if b:
                flow[m, b[0]].update({"end": 1, "joined": a is None, "in": a is not None and a != b})
    expected = [(*k, *[int(v[x]) for x in ("start", "joined", "in", "left", "out", "end")]) for k, v in flow.items()]
    assert_same_bag(rows_of(member_changes.gym_membership_flow(spark, odd_dir)), expected)


def test_occupancy_counts_every_minute(spark, odd_dir):
    present, days = Counter(), gym.DAYS
    for r in gym.build_member_wide(gym.unique_members(gym.load_gym(spark, odd_dir))).collect():
        if r.avg_time_check_in and r.avg_time_check_out:
            a, b = [int(t[:2]) * 60 + int(t[3:]) for t in (r.avg_time_check_in, r.avg_time_check_out)]
            for i, d in enumerate(days):
                if r[d]:
                    present.update((i * 1440 + m) % 10080 for m in range(a, b + 1440 * (b < a)))
    expected = []
    for h in range(168):
        counts = [present[h * 60 + m] for m in range(60)]
        top = max(counts)
        expected.append((days[h // 24], h % 24, top, f"{h % 24:02d}:{counts.index(top):02d}" if top else None, sum(counts)))
    assert_same_bag(rows_of(gym_occupancy.gym_occupancy(spark, odd_dir)), expected)
    assert rows_of(gym_occupancy.occupancy(gym.load_gym(spark, odd_dir).limit(0)))[0][2:] == (0, None, 0)


def test_month_completion(spark, odd_dir):
    reports = {r.feed_id: r for r in feed.load_feed(spark, odd_dir).collect()}.values()
    number = lambda d: d.year * 12 + d.month - 1
    s, t = min(number(r.received_at) for r in reports), max(number(r.received_at) for r in reports)
    cells = Counter()
    used = [r for r in reports if r.total_laid_off is not None and r.date and s <= number(r.date) <= number(r.received_at)]
    for r in used:
        cells[number(r.date), number(r.received_at) - number(r.date)] += r.total_laid_off
    months = {number(r.date) for r in used}
    c = lambda m, d: sum(cells[m, x] for x in range(d + 1))
    oldest, expected = t - min(months), []
    growth = []
    for d in range(oldest):
        seen = [m for m in months if t - m >= d + 1]
        below = sum(c(m, d) for m in seen)
        growth.append(sum(c(m, d + 1) for m in seen) / below if below else 1)
    for m in months:
        final = reported = c(m, t - m)
        for d in range(t - m, oldest):
            final *= growth[d]
        expected.append((m // 12, m % 12 + 1, t - m, reported, round(float(final), 5), round(100 * reported / final, 5) if final else None))
    assert_same_bag([tuple(round(v, 5) if isinstance(v, float) else v for v in r) for r in feed.feed_month_completion(spark, odd_dir).collect()], expected)


def test_report_book_holds_each_report_in_full(spark, small_dir, scratch):
    book = layoffs_book.layoffs_report_book(spark, small_dir, f"{scratch}/book").collect()
    for name in layoffs_book.REPORTS:
        rows = getattr(layoffs, name)(spark, small_dir).collect()
        assert_same_bag([tuple(r.cells) for r in book if r.report == name], [tuple(None if v is None else str(v) for v in r) for r in rows])
        assert spark.read.option("header", True).csv(f"{scratch}/book/csv/{name}").columns == list(rows[0].asDict())


def test_report_book_computes_a_report_once_and_keeps_its_order(spark, odd_dir, scratch, monkeypatch):
    plans, write = {}, layoffs_book.write_csv

    def noting_plan(rows, path):
        plans[path.rsplit("/", 1)[1]] = rows._jdf.queryExecution().optimizedPlan().toString()
        return write(rows, path)

    monkeypatch.setattr(layoffs_book, "write_csv", noting_plan)
    layoffs_book.layoffs_report_book(spark, odd_dir, f"{scratch}/book")
    clean = spark.table("layoffs_staging")
    for name, report in layoffs_book.REPORTS.items():
        assert plans[name].startswith("InMemoryRelation")  # the rows of the saved table, not computed again
        assert name[:3] != "top" or "InMemoryTableScan" in plans[name]  # and from totals that other reports use too
        lines = []
        for part in sorted(glob.glob(f"{scratch}/book/csv/{name}/part-*")):
            with open(part, encoding="utf-8", newline="") as f:
                lines += list(csv.reader(f))[1:]
        assert lines == [["NULL" if v is None else str(v) for v in r] for r in report(clean).collect()]


def test_peak_month_breakdown_of_odd_rows(spark):
    # Made-up rounds: no company, no date, no or zero headcount, a round that came twice.
    def share(*rounds):
        rows = [(c, "x", "Food", n, "0.1", d, "Seed", "NL", f) for c, n, d, f in rounds]
        return [(r.Year, r.company, r.CompanyLayoffs, r.TotalLayoffs, r.TotalFundsRaised_millions)
                for r in layoffs.breakdown_peak_month(spark.createDataFrame(rows, layoffs.LAYOFFS_SCHEMA)).collect()]

    may, june = dt.date(2022, 5, 1), dt.date(2022, 6, 1)
    rounds = [(None, 5, may, None), ("a", 5, may, 1.0), ("a", 5, may, 1.0), ("b", 0, may, 7.0), ("b", None, may, 7.0), ("a", 14, june, 1.0), ("c", 3, None, 2.0)]
    funds = share(("a", 5, may, 2.0))[0][4]
    assert share(*rounds) == [(2022, "a", "10", "15", funds), (2022, None, "5", "15", funds)]
    assert share(*rounds, ("c", 13, None, 2.0)) == []  # rounds without a date have the most layoffs
    assert share(*rounds[3:5]) == []


def test_ledger_accounts_for_every_row(spark, odd_dir):
    raw = layoffs.load_layoffs(spark, odd_dir)
    rows = [tuple(r) for r in raw.collect()]
    trimmed = [tuple(v.strip(" ") if isinstance(v, str) else v for v in r) for r in rows]
    kept = set(trimmed)
    fix = lambda old, new, v: v and re.sub(re.escape(old), new, v, flags=re.I)
    places = sum(fix("Dusseldorf", "Düsseldorf", r[1]) != r[1] for r in kept)
    labels = sum(bool(r[2]) and r[2].lower().startswith("crypto") and r[2] != "Crypto" for r in kept)
    countries = sum(fix("United States.", "United States", r[7]) != r[7] for r in kept)
    donors = {(r[0], fix("Dusseldorf", "Düsseldorf", r[1])) for r in kept if r[2]}
    filled = sum(not r[2] and None not in r[:2] and (r[0], fix("Dusseldorf", "Düsseldorf", r[1])) in donors for r in kept)
    unreported = sum(not r[3] and not r[4] for r in kept)
    laid_off = sum(r[3] or 0 for r in trimmed) - sum(r[3] or 0 for r in kept)
    n, m = len(rows), len(kept)
    expected = [(1, n, sum(a != b for a, b in zip(rows, trimmed)), 0, 0), (2, n, 0, n - m, laid_off), (3, m, places, 0, 0), (4, m, labels, 0, 0),
                (5, m, countries, 0, 0), (6, m, filled, 0, 0), (7, m, 0, unreported, 0)]
    assert_same_bag(rows_of(layoffs_book.layoffs_clean_ledger(spark, odd_dir)), expected)
    assert_same_bag(rows_of(layoffs_book.cleaning_ledger(raw.limit(0))), [(i, 0, 0, 0, 0) for i in range(1, 8)])


def test_partial_repeats_are_dropped(spark, odd_dir):
    clean = layoffs.cleaned(spark, odd_dir)
    # Made-up rounds: blanks, zeros, repeats, contradictions and a missing place.
    day = dt.date(2023, 1, 5)
    made_up = [("a", "x", "Food", 5, "0.1", day, "Seed", "NL", 1.0), ("a", "x", "Food", 0, "0.1", day, "", "NL", None), ("a", "x", "Food", None, "0.10", day, "", "NL", None),
               ("a", "x", None, 5, None, day, None, None, 0.0), ("a", "x", "", 5, "", day, None, None, None), ("b", None, "Food", 5, "0.1", day, None, "NL", None),
               ("b", None, "Food", 5, "0.1", day, "Seed", "NL", None), ("c", "x", None, 5, "0.1", day, None, "NL", None), ("c", "x", "", 5, "0.1", day, None, "NL", None)]
    for table in (clean, spark.createDataFrame(made_up, clean.schema)):
        rows, rounds = [tuple(r) for r in table.collect()], defaultdict(list)
        at = [LAYOFF_COLUMNS.index(c) for c in layoffs_book.ROUND]
        details = [i for i in range(9) if i not in at]
        bare = lambda r: [None if r[i] == "" or i == 3 and r[i] == 0 else r[i] for i in details]
        for r in set(rows):
            if all(r[i] for i in at):
                rounds[tuple(r[i] for i in at)].append(bare(r))
        partial = lambda a, b: a != b and all(x is None or x == y for x, y in zip(a, b))
        stays = [r for r in rows if not any(partial(bare(r), b) for b in rounds.get(tuple(r[i] for i in at), []))]
        assert len(stays) < len(rows)
        assert_same_bag(rows_of(layoffs_book.drop_partial_repeats(table)), stays)


def test_partial_repeats_shuffle_only_rounds_with_different_details(spark):
    day = dt.date(2023, 1, 5)
    # Made-up rounds: one with a partial repeat and equal rows, one alone, and rows without a company, place or date.
    full, part = ("a", "x", "Food", 5, "0.1", day, "Seed", "NL", 1.0), ("a", "x", "Food", 0, "0.1", day, "", "NL", None)
    others = [("b", "x", None, 5, "0.1", day, None, "NL", None), ("", "x", *full[2:]), ("", "x", *part[2:]), (None, None, "Food", 5, "0.1", None, None, None, None),
              (None, None, "Food", None, "0.1", None, None, None, None)]
    table = spark.createDataFrame([full, full, part, part, *others], layoffs.LAYOFFS_SCHEMA)
    result = layoffs_book.drop_partial_repeats(table)
    assert_same_bag(rows_of(result), [full, full, *others])
    assert result.columns == table.columns
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    sides = plan[plan.index("Join LeftAnti"):]
    assert sides.count("isnotnull(sets") == 2  # both sides of the comparison leave the other rounds where they are
    assert rows_of(layoffs_book.drop_partial_repeats(table.limit(0))) == []
