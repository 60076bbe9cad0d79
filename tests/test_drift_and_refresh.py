"""Feature drift against a plain count, and refreshed accounts."""

import datetime
import math
from collections import Counter, defaultdict

from churnkit.plans import drift, files
from churnkit.plans.accounts import accounts
from churnkit.plans.requests import distinct_requests
from churnkit.schema import ACCOUNT_COLUMNS, FEATURES
from tests.compare import assert_same_rows, duck


def plain_value(text, is_text):
    if text in (None, "_", "", " ") or text.strip(" ").lower() == "nan":
        return None
    if is_text:
        return text
    try:
        value = float(text.strip(" "))
    except ValueError:
        return None
    return value if "e" not in text.lower() and -2147483649 < value < 2147483648 else None


def test_drift_equals_a_plain_count(spark, small_dir):
    reference, requests = accounts(spark, small_dir).collect(), distinct_requests(spark, small_dir).collect()
    expected = []
    for name in FEATURES:
        is_text = name in ("Surname", "Geography", "Gender")
        values = [plain_value(r[name], is_text) for r in reference]
        present = sorted(v for v in values if v is not None)
        if is_text:
            common = sorted(Counter(present).items(), key=lambda c: (-c[1], c[0]))[:9]
            place = {v: i for i, (v, _) in enumerate(common)}
            find = lambda v: place.get(v, "other")
        else:
            edges = {present[math.ceil(k * len(present) / 10) - 1] for k in range(1, 10)}
            find = lambda v: sum(e < v for e in edges)
        q = Counter("missing" if v is None else find(v) for v in values)
        weeks, probes = defaultdict(Counter), defaultdict(Counter)
        for r in requests:
            day = r.SubmittedAt.date()
            week, value = day - datetime.timedelta(day.weekday()), plain_value(r[name], is_text)
            found = "missing" if value is None else find(value)
            weeks[week][found] += 1
            if r.Channel != "probe":
                probes[week][found] += 1

        def index(counts):
            if not counts:
                return None
            pairs = [(max(counts[b] / counts.total(), 1e-4), max(q[b] / q.total(), 1e-4)) for b in counts.keys() | q.keys()]
            return sum((a - b) * math.log(a / b) for a, b in pairs)
        expected += [(week, name, n.total(), index(n), index(probes[week])) for week, n in weeks.items()]
    assert_same_rows(drift.feature_drift_report(spark, small_dir).collect(), expected)


def test_refreshed_accounts(spark, small_dir):
    exports = files.account_file_ingest(spark, small_dir)
    got = files.account_refresh_job(spark, small_dir)
    newest = {}
    for r in sorted(exports.collect(), key=lambda r: (r.file_name, r.line_no)):
        if r.Exited in ("0", "1"):
            newest[r.CustomerId] = tuple(r[c] for c in ACCOUNT_COLUMNS)
    current = {r[0]: r for r in duck(small_dir).execute(f"SELECT {', '.join(ACCOUNT_COLUMNS)} FROM churn_accounts").fetchall()}
    expected = [(*(new := newest.get(key, current.get(key))),
                 "inserted" if key not in current else "unchanged" if new == current[key] else "updated")
                for key in newest.keys() | current.keys()]
    assert_same_rows(got.collect(), expected)
    again = files.refresh_accounts(got.drop("change"), exports)
    assert again.filter("change <> 'unchanged'").count() == 0
    assert again.drop("change").exceptAll(got.drop("change")).count() == 0
