"""Transfer pairs, transaction sizes, label spellings and suggested categories against plain Python."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sparkledger.functions.periods import Grain
from sparkledger.operators import labels, sizes, transfers
from sparkledger.plans import reviews
from sparkledger.schema import LEDGER_SCHEMA

WHITE_SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"


def _expected_days(legs):
    """How many pairs and single legs each currency, size and pair of days has."""
    out, back = Counter(), Counter()
    for r in legs:
        (out if r.Jumlah < 0 else back)[r.Wang, abs(r.Jumlah), r.Tarikh] += 1
    found = Counter()
    for apart in range(4):
        for wang, size, day in sorted(out):
            later = (wang, size, day + dt.timedelta(days=apart))
            n = min(out[wang, size, day], back[later])
            found[wang, size, day, later[2]] += n
            out[wang, size, day] -= n
            back[later] -= n
    found.update({(w, s, d, None): n for (w, s, d), n in out.items()})
    found.update({(w, s, None, d): n for (w, s, d), n in back.items()})
    return +found


def _check_pairs(spark, ledger):
    legs = [r for r in ledger.collect() if r.Kategori == "Pertukaran" and r.Jumlah]
    found = transfers.match_transfers(ledger).collect()
    assert Counter((r.Wang, r.Jumlah, r.out_date, r.in_date) for r in found) == _expected_days(legs)
    ends = Counter((r.Wang, -r.Jumlah, r.out_date, r.out_account) for r in found if r.out_date)
    ends += Counter((r.Wang, r.Jumlah, r.in_date, r.in_account) for r in found if r.in_date)
    assert ends == Counter((r.Wang, r.Jumlah, r.Tarikh, r.Akaun) for r in legs)


def test_transfer_legs_pair_up(spark, data_dir):
    _check_pairs(spark, spark.read.parquet(f"{data_dir}/ledger_arrivals.parquet"))


def test_common_amounts_pair_up(spark):
    draw = random.Random(2)
    # Made-up transfers of few sizes within two weeks, so that many legs compete.
    row = lambda: (
        dt.date(2024, 2, 20) + dt.timedelta(days=draw.randrange(14)), "x", draw.choice(["Pertukaran"] * 9 + ["pertukaran", None]),
        f"A{draw.randrange(5)}", draw.choice(["MYR", "USD"]), Decimal(draw.choice([-5, -5, 5, 5, 7, -7, 0])),
    )
    ledger = spark.createDataFrame([row() for _ in range(3000)], LEDGER_SCHEMA)
    _check_pairs(spark, ledger.repartition(3))
    assert transfers.match_transfers(ledger.limit(0)).collect() == []


@pytest.mark.parametrize("together", [False, True])
def test_sizes_are_within_one_percent(spark, data_dir, together):
    ledger = spark.read.parquet(f"{data_dir}/ledger_entries.parquet")
    if together:  # accounts put together, so that periods hold thousands of sizes
        ledger = ledger.withColumn("Akaun", F.lit("all"))
    starts = sizes.period_start(F.col("Tarikh"), Grain.QUARTERLY)
    actual = defaultdict(list)
    for r in ledger.filter("Jumlah is not null").select("Akaun", "Wang", starts.alias("start"), "Jumlah").collect():
        actual[r.Akaun, r.Wang, r.start].append(abs(r.Jumlah))
    found = sizes.period_sizes(sizes.daily_sizes(ledger)).collect()
    totals = Counter()
    for r in found:
        totals[r.grain] += r.transactions
    assert set(totals.values()) == {sum(map(len, actual.values()))} and len(totals) == len(Grain)
    quarters = {(r.Akaun, r.Wang, r.Tarikh): r for r in found if r.grain == "quarterly"}
    assert quarters.keys() == actual.keys()
    for key, r in quarters.items():
        n, all_sizes = r.transactions, actual[key]
        assert n == len(all_sizes) and min(all_sizes) <= r.median <= r.p90 <= max(all_sizes)
        for value, below, above in ((r.median, 0.51, 0.51), (r.p90, 0.91, 0.11)):
            assert sum(s < value for s in all_sizes) <= below * n and sum(s > value for s in all_sizes) <= above * n


def test_each_label_has_one_spelling(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/ledger_entries.parquet").collect()
    bare = lambda text: re.sub(WHITE_SPACE, "", text).lower()
    main = {}
    for c in reviews.LABELS:
        counts = Counter(r[c] for r in rows if r[c] is not None)
        for text in sorted(counts, key=lambda t: (-counts[t], t.encode())):
            main.setdefault((c, bare(text)), text)
    expected = Counter(tuple(main.get((c, bare(r[c])), None) if c in reviews.LABELS and r[c] is not None else r[c] for c in r.asDict()) for r in rows)
    found = reviews.clean_labels(spark, data_dir)
    assert Counter(map(tuple, found.collect())) == expected
    assert labels.replaced_spellings(found, reviews.LABELS).isEmpty()


def test_spellings_that_tie_or_are_null(spark):
    rows = spark.createDataFrame([(" MYR",), ("MYR",), ("m yr",), (None,), ("US\u3000D",), ("é",), ("e",)], "Wang string")
    found = {(r.spelling, r.main, r.n_rows) for r in labels.replaced_spellings(rows, ["Wang"]).collect()}
    assert found == {("MYR", " MYR", 1), ("m yr", " MYR", 1)}


def test_suggested_categories(spark, data_dir):
    found = reviews.suggest_categories(spark, data_dir)
    rows = found.collect()
    judged = [r for r in rows if r.Kategori is not None]
    assert sum(r.Kategori == r.suggested for r in judged) >= 0.9 * len(judged) > 900
    assert all(r.suggested for r in rows)
    by_text = defaultdict(set)
    for r in rows:
        by_text[r.Keterangan].add(r.suggested)
    assert all(len(s) == 1 for s in by_text.values())
    known = spark.createDataFrame([("bus 12", "Travel"), ("bus home", "Travel"), ("rice", "Food"), (None, "Travel")], "Keterangan string, Kategori string")
    wanted = spark.createDataFrame([("Rice 5", "?"), (None, None), ("", None), ("new words", None)], "Keterangan string, Kategori string")
    suggested = [r.suggested for r in sorted(labels.suggest_categories(known, wanted).collect(), key=lambda r: r.Keterangan or "")]
    assert sorted(suggested) == ["Food", "Travel", "Travel", "Travel"]
    assert [r.suggested for r in labels.suggest_categories(known.limit(0), wanted.limit(1)).collect()] == [None]
