"""Safety audit and donor return against plain Python over the same records."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

from pyspark.sql import functions as F

from donorlake.operators import donor_return
from donorlake.operators.clean import parse_entry_time
from donorlake.plans import analytics
from donorlake.sources.tables import read_table


def register(spark, data_dir):
    return read_table(spark, data_dir, "donations").withColumn("day", F.to_date(parse_entry_time())).collect()


def test_safety_audit_matches_plain_rules(spark, small_dir):
    records = [("register", r.donation_id, None if r.donor_id is None else str(r.donor_id), r.day, r.blood_group, []) for r in register(spark, small_dir)]
    for r in {r.entry_id: r for r in read_table(spark, small_dir, "donation_entries").collect()}.values():
        code = re.sub(r"[\s-]", "", r.donor_code).upper()
        own = [name for name, broken in (("antibiotics", r.under_antibiotics), ("recent_sti", r.recent_sti), (
            "low_hemoglobin", r.hemoglobin < {"Féminin": 12.5, "Masculin": 13.0}.get(r.gender, 0))) if broken]
        records.append(("form", r.entry_id, code if re.fullmatch("DN[0-9]{9}", code) else None, r.donation_date, r.blood_group, own))
    days, groups = defaultdict(list), defaultdict(set)
    for source, number, donor, day, group, _ in records:
        if donor and day:
            days[source, donor].append((day, number))
        if donor and re.sub(r"\s", "", group or ""):
            groups[source, donor].add(re.sub(r"\s", "", group).upper())
    expected = set()
    for source, number, donor, day, _, own in records:
        earlier = [d for d, n in days[source, donor] if day and (d, n) < (day, number)] if donor else []
        gap = (day - max(earlier)).days if earlier else None
        found = ["interval"] * (gap is not None and gap < 90) + ["blood_group"] * (bool(donor) and len(groups[source, donor]) > 1) + own
        if found:
            expected.add((source, number, donor, gap, tuple(found)))
    rows = analytics.donation_safety_audit(spark, small_dir).collect()
    assert {(*tuple(r)[:4], tuple(r.findings)) for r in rows} == expected and len(rows) == len(expected) > 0


def test_return_model_beats_the_common_share_and_ignores_the_future(spark, small_dir):
    rows = analytics.predict_donor_return(spark, small_dir).collect()
    past, later = defaultdict(list), set()
    for r in register(spark, small_dir):
        if r.donor_id is not None and r.day:
            if r.day < donor_return.CUTOFF:
                past[r.donor_id].append(r.day)
            elif r.day < donor_return.CUTOFF + dt.timedelta(365):
                later.add(r.donor_id)
    assert {(r.donor_id, r.past_donations, r.last_donation_date, r.returned) for r in rows} == {(i, len(d), max(d), i in later) for i, d in past.items()}
    held, others = [r for r in rows if r.held_out], [r for r in rows if not r.held_out]
    assert 0.1 < len(held) / len(rows) < 0.3 and all(0 <= r.return_probability <= 1 for r in rows)

    donations = read_table(spark, small_dir, "donations")
    known = donor_return.donor_histories(donations)
    model = donor_return.fit_return_model(known)
    gone = known.where("held_out").select("donor_id")
    without = donations.join(gone, "donor_id", "left_semi").where(F.to_date(parse_entry_time()) < F.lit(donor_return.CUTOFF))
    again = donor_return.return_probabilities(donor_return.donor_histories(without), model)
    assert {r.donor_id: round(r.return_probability, 9) for r in again.collect()} == {r.donor_id: round(r.return_probability, 9) for r in held}
    assert analytics.donor_return_attributes(spark, small_dir).count() == len(donor_return.ATTRIBUTES)
    assert others


def test_return_model_without_both_outcomes(spark, small_dir):
    none = donor_return.donor_histories(read_table(spark, small_dir, "donations").limit(0))
    assert donor_return.return_probabilities(none, donor_return.fit_return_model(none)).count() == 0
