"""Reference SQL (DuckDB) for the screening, profile, geography and peer queries.

The rule conditions are generated from the same rule table the Spark
operators compile, so a changed threshold changes both.  Each
``<QUERY>_SQL`` constant runs over the input tables registered as views
under their table names; the as-of date is the jobs' default, 2024-02-01.
"""

from __future__ import annotations

from donorlake.functions.rules import GATE_ORDER, PERMANENT_GATES, RULES, RULES_BY_SEVERITY, TEMPORARY_GATES
from donorlake.operators.clean import CLEAN_CANDIDATES_CTE
from donorlake.operators.requests import RANGES, REQUIRED_FIELDS
from donorlake.operators.text import STOP_WORDS
from donorlake.schema import FEATURE_FLAGS, TOTAL_FLAGS, FEMALE_FLAGS, CLEAN_CANDIDATE_COLUMNS

# Shared fragments: the clean-candidate common table, the as-of date, BMI and days since donation.
W = f"WITH {CLEAN_CANDIDATES_CTE}"
AS_OF = "DATE '2024-02-01'"
BMI = "(CASE WHEN height <> 0 THEN weight / ((height / 100.0) * (height / 100.0)) END)"
DAYS = f"(CAST({AS_OF} - last_donation_date AS INTEGER))"


def pct(a, b):
    """100 * a / b as a double; null when b is 0."""
    return f"(100 * CAST({a} AS DOUBLE) / NULLIF({b}, 0))"


def cond(r, strict):
    """The firing condition of rule ``r`` over a clean-candidate row."""
    if r.flag:
        c = f"{r.flag} = 'Oui'" if (strict or not r.loose) else f"lower({r.flag}) IN ('oui', 'yes', '1', 'true')"
    elif r.name == "low_hemoglobin":
        c = "(gender = 'Femme' AND hemoglobin_level < 12.5) OR (gender = 'Homme' AND hemoglobin_level < 13.0)"
    elif r.name == "recent_donation":
        c = f"has_donated_before = 'Oui' AND {DAYS} < 90"
    elif r.name == "underweight": c = f"{BMI} < 18.5"
    elif r.name == "obese": c = f"{BMI} >= 30"
    elif r.name == "age_range": c = "age < 18 OR age > 65"
    if r.female_only: c = f"gender = 'Femme' AND ({c})"
    return f"coalesce(({c}), false)"
def text(r):
    """The reason text of rule ``r``."""
    if r.name == "low_hemoglobin": return "CASE WHEN gender = 'Femme' THEN 'Hemoglobin is under 12.5' ELSE 'Hemoglobin is under 13.0' END"
    if r.name == "recent_donation": return f"'Donated ' || {DAYS} || ' days ago (<90 days)'"
    if r.name == "underweight": return f"'BMI ' || printf('%.1f', {BMI}) || ' is under 18.5'"
    if r.name == "obese": return f"'BMI ' || printf('%.1f', {BMI}) || ' is 30 or more'"
    if r.name == "age_range": return "'Age ' || age || ' is not from 18 to 65'"
    return f"'Answered yes: {r.topic}'"
def struct(r):
    """The (rule, reason, severity, type) entry of rule ``r``."""
    return f"{{'rule': '{r.name}', 'reason': {text(r)}, 'severity': CAST({r.severity} AS INTEGER), 'type': '{r.type}'}}"
REASONS = "list_filter([" + ", ".join(f"CASE WHEN {cond(r, False)} THEN {struct(r)} END" for r in RULES_BY_SEVERITY) + "], lambda x: x IS NOT NULL)"
def names(rules):
    """The names of the firing gate rules, in the given order."""
    return "list_filter([" + ", ".join(f"CASE WHEN {cond(r, True)} THEN '{r.name}' END" for r in rules) + "], lambda x: x IS NOT NULL)"
INELIGIBILITY_REASONS_SQL = f"{W} SELECT candidate_id, {REASONS} AS reasons FROM clean_candidates"
RULE_VERDICT_SQL = f"""{W}, g AS (SELECT candidate_id, {names(PERMANENT_GATES)} AS perm, {names(TEMPORARY_GATES)} AS temp FROM clean_candidates)
  SELECT candidate_id,
   CASE WHEN len(perm) > 0 THEN 'Definitivement Non-eligible' WHEN len(temp) > 0 THEN 'Temporairement Non-eligible' END AS verdict,
   CASE WHEN len(perm) > 0 THEN [0.9, 0.05, 0.05]::DOUBLE[] WHEN len(temp) > 0 THEN [0.1, 0.2, 0.7]::DOUBLE[] END AS probability,
   CASE WHEN len(perm) > 0 THEN perm WHEN len(temp) > 0 THEN temp END AS rules FROM g"""
gate_idx = {r.name: r.gate for r in GATE_ORDER}
DISTRICT_DEFERRAL_SUMMARY_SQL = f"""{W}, g AS (SELECT candidate_id, residence_district, {names(PERMANENT_GATES)} AS perm, {names(TEMPORARY_GATES)} AS temp FROM clean_candidates),
  v AS (SELECT residence_district, CASE WHEN len(perm) > 0 THEN 'Definitivement Non-eligible' WHEN len(temp) > 0 THEN 'Temporairement Non-eligible' ELSE 'Undecided' END AS verdict,
        CASE WHEN len(perm) > 0 THEN perm WHEN len(temp) > 0 THEN temp END AS rules FROM g),
  c AS (SELECT residence_district, verdict, count(*) AS candidates FROM v GROUP BY 1, 2),
  r AS (SELECT residence_district, verdict, unnest(rules) AS rule FROM v WHERE rules IS NOT NULL),
  rc AS (SELECT residence_district, verdict, rule, count(*) AS n FROM r GROUP BY 1, 2, 3),
  gi AS (SELECT * FROM (VALUES {", ".join(f"('{k}', {v})" for k, v in gate_idx.items())}) t(rule, gate)),
  best AS (SELECT residence_district, verdict, rule, n, row_number() OVER (PARTITION BY residence_district, verdict ORDER BY n DESC, gate) AS k FROM rc JOIN gi USING (rule))
  SELECT c.residence_district, c.verdict, c.candidates, b.rule AS leading_rule, b.n AS leading_count
  FROM c LEFT JOIN (SELECT * FROM best WHERE k = 1) b ON c.residence_district IS NOT DISTINCT FROM b.residence_district AND c.verdict = b.verdict"""
feat = []
flags = {c: f"CAST(coalesce({c} = 'Oui', false) AS INTEGER)" for c in FEATURE_FLAGS}
feat += [f"{flags[c]} AS {c}" for c in FEATURE_FLAGS]
donated = "CAST(coalesce(has_donated_before = 'Oui', false) AS INTEGER)"
lowhb = "CAST(coalesce(CASE WHEN gender = 'Femme' THEN hemoglobin_level < 12.5 ELSE hemoglobin_level < 13.0 END, false) AS INTEGER)"
under = f"CAST(coalesce({BMI} < 18.5, false) AS INTEGER)"
ageout = "CAST(coalesce(age < 18 OR age > 65, false) AS INTEGER)"
days = f"(CASE WHEN {donated} = 1 AND last_donation_date IS NOT NULL THEN {DAYS} ELSE 9999 END)"
health = " + ".join(flags[c] for c in TOTAL_FLAGS)
fem = " + ".join(flags[c] for c in FEMALE_FLAGS)
vr = f"CAST({days} <= 90 AS INTEGER)"
risk = f"({lowhb} + {under} + {ageout} + {vr} + {flags['ineligible_antibiotics']} + CAST(({health}) > 0 AS INTEGER) + CAST(({fem}) > 0 AS INTEGER))"
feat += [f"{donated} AS has_donated_before", "CAST(coalesce(gender = 'Femme', false) AS INTEGER) AS is_female", f"{BMI} AS bmi",
  f"CASE WHEN {BMI} > 0 AND {BMI} <= 18.5 THEN 'Underweight' WHEN {BMI} > 18.5 AND {BMI} <= 25 THEN 'Normal' WHEN {BMI} > 25 AND {BMI} <= 30 THEN 'Overweight' WHEN {BMI} > 30 THEN 'Obese' END AS bmi_category",
  f"{under} AS is_underweight",
  "CASE WHEN age > 0 AND age <= 25 THEN 'Young' WHEN age > 25 AND age <= 35 THEN 'Young Adult' WHEN age > 35 AND age <= 45 THEN 'Middle Age' WHEN age > 45 AND age <= 55 THEN 'Senior Adult' WHEN age > 55 THEN 'Elderly' END AS age_group",
  f"{ageout} AS age_outside_range", f"{lowhb} AS low_hemoglobin", f"CAST({days} AS INTEGER) AS days_since_last_donation",
  f"CAST({days} <= 180 AS INTEGER) AS recent_donation", f"{vr} AS very_recent_donation", f"CAST({days} < 90 AS INTEGER) AS donated_within_3_months",
  f"CAST({health} AS INTEGER) AS health_risks_count", f"CAST(({health}) > 0 AS INTEGER) AS has_health_risks",
  f"CAST({fem} AS INTEGER) AS female_ineligible_score", f"CAST(({fem}) > 0 AS INTEGER) AS female_ineligible",
  f"CAST({risk} AS INTEGER) AS risk_score", f"CAST({risk} >= 2 AS INTEGER) AS high_risk"]
SCREENING_FEATURES_SQL = f"{W} SELECT candidate_id, {', '.join(feat)} FROM clean_candidates"
codes = [("age_outside_18_65", "age < 18 OR age > 65"), ("weight_below_50", "weight < 50"), ("bmi_below_18_5", f"{BMI} < 18.5"),
         ("bmi_30_or_more", f"{BMI} >= 30"), ("donated_under_90_days", f"has_donated_before = 'Oui' AND {DAYS} < 90"),
         ("low_hemoglobin", "CASE WHEN gender = 'Femme' THEN hemoglobin_level < 12.5 ELSE hemoglobin_level < 13.0 END"),
         ("period_under_14_days", f"gender = 'Femme' AND CAST({AS_OF} - last_menstrual_date AS INTEGER) < 14")]
SCREENING_WARNINGS_SQL = f"""{W} SELECT candidate_id, list_filter([{", ".join(f"CASE WHEN coalesce({c}, false) THEN '{n}' END" for n, c in codes)}], lambda x: x IS NOT NULL) AS warnings FROM clean_candidates"""
DONOR_PROFILE_SQL = f"""{W}, f AS (SELECT candidate_id, age, hemoglobin_level, {BMI} AS bmi, CAST({health} AS INTEGER) AS risks, {donated} AS donated, {days} AS days FROM clean_candidates)
  SELECT candidate_id, CASE WHEN age < 25 THEN 'Young Donor' WHEN age < 40 THEN 'Prime Donor' ELSE 'Mature Donor' END AS age_profile,
   CASE WHEN risks = 0 AND coalesce(bmi >= 18.5 AND bmi < 30, false) THEN CASE WHEN coalesce(hemoglobin_level > 14, false) THEN 'Optimal Health' ELSE 'Good Health' END
        WHEN risks = 1 OR coalesce(bmi < 18.5 OR bmi >= 30, false) THEN 'Monitored Health' ELSE 'Health Concerns' END AS health_profile,
   CASE WHEN donated = 0 THEN 'First-time Donor' WHEN days < 180 THEN 'Recent Donor' WHEN days < 365 THEN 'Regular Donor' ELSE 'Returning Donor' END AS donation_profile FROM f"""
waits = {r.name: r.wait_days for r in RULES if r.wait_days is not None}
wait_case = "CASE " + " ".join(f"WHEN x.rule = '{k}' THEN {v}" for k, v in waits.items() if k != "recent_donation") + f" WHEN x.rule = 'recent_donation' THEN CASE WHEN d >= 0 THEN 90 - d END END"
ELIGIBILITY_TIMELINE_SQL = f"""{W}, r AS (SELECT candidate_id, {DAYS} AS d, {REASONS} AS reasons FROM clean_candidates),
  e AS (SELECT candidate_id, unnest(list_transform(reasons, lambda x, i: {{'reason': x.reason, 'type': x.type, 'days': {wait_case}, 'pos': i}})) AS t FROM r),
  k AS (SELECT candidate_id, t.reason AS reason, t.days AS days, t.pos AS pos FROM e WHERE t.type <> 'Permanent' AND t.days > 0),
  agg AS (SELECT candidate_id, list({{'reason': reason, 'eligible_after': CAST({AS_OF} + days AS DATE), 'days_to_wait': CAST(days AS INTEGER)}} ORDER BY days DESC, pos) AS timeline FROM k GROUP BY 1)
  SELECT c.candidate_id, coalesce(agg.timeline, []) AS timeline FROM clean_candidates c LEFT JOIN agg USING (candidate_id)"""
num = ["candidate_id", "age", "height", "weight", "hemoglobin_level", "is_eligible"]
SELECT_PROFILE_COLUMNS_SQL = f"""{W} {" UNION ALL ".join(f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_count, CAST(count({c}) AS DOUBLE) / count(*) AS fill_ratio, {'false' if c == 'candidate_id' else 'true'} AND count(DISTINCT {c}) > 2 AND CAST(count({c}) AS DOUBLE) / count(*) >= 0.5 AS kept FROM clean_candidates" for c in num)}"""
types = {"candidate_id": "bigint", "age": "int", "height": "double", "weight": "double", "hemoglobin_level": "double", "is_eligible": "int"}
dates = {"form_fill_date", "birth_date", "last_donation_date", "last_menstrual_date"}
def dtype(c): return types.get(c, "date" if c in dates else "string")
COLUMN_PROFILE_SQL = f"""{W} {" UNION ALL ".join(f"SELECT CAST({i+1} AS INTEGER) AS position, '{c}' AS column_name, '{dtype(c)}' AS data_type, count({c}) AS non_null, count(*) - count({c}) AS null_count FROM clean_candidates" for i, c in enumerate(CLEAN_CANDIDATE_COLUMNS))}"""
BOX_STATS_SQL = f"""{W}, m AS (
  SELECT 'hemoglobin_by_gender' AS spec, gender AS grp, hemoglobin_level AS v FROM clean_candidates UNION ALL
  SELECT 'hemoglobin_by_label', eligibility, hemoglobin_level FROM clean_candidates UNION ALL
  SELECT 'age_by_label', eligibility, CAST(age AS DOUBLE) FROM clean_candidates),
  q AS (SELECT spec, grp, count(*) AS n, quantile_cont(v, 0.25) q1, quantile_cont(v, 0.5) median, quantile_cont(v, 0.75) q3 FROM m WHERE grp IS NOT NULL AND v IS NOT NULL GROUP BY 1, 2),
  f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
  SELECT f.spec, f.grp, f.n, f.q1, f.median, f.q3, min(v) FILTER (WHERE v >= lo) AS whisker_low, max(v) FILTER (WHERE v <= hi) AS whisker_high,
   count(*) FILTER (WHERE v < lo OR v > hi) AS outliers FROM f JOIN m USING (spec, grp) WHERE v IS NOT NULL GROUP BY f.spec, f.grp, f.n, f.q1, f.median, f.q3"""
MODAL_RANGES_SQL = f"""{W}, m AS (
  SELECT 'age' AS measure, CAST(age AS DOUBLE) AS value FROM clean_candidates UNION ALL
  SELECT 'weight', round_even(weight * 10, 0) / 10 FROM clean_candidates UNION ALL
  SELECT 'hemoglobin', round_even(hemoglobin_level * 10, 0) / 10 FROM clean_candidates),
  c AS (SELECT measure, value, count(*) AS n FROM m WHERE value IS NOT NULL GROUP BY 1, 2),
  r AS (SELECT *, row_number() OVER (PARTITION BY measure ORDER BY n DESC, value) AS k FROM c),
  s AS (SELECT measure, min(value) AS low, max(value) AS high FROM r WHERE k <= 5 GROUP BY 1),
  l AS (SELECT 'age' AS measure UNION ALL SELECT 'weight' UNION ALL SELECT 'hemoglobin')
  SELECT l.measure, s.low, s.high FROM l LEFT JOIN s USING (measure)"""
RING = """(CASE WHEN geometry.type = 'Polygon' THEN CAST(geometry.coordinates AS JSON)->0 WHEN geometry.type = 'MultiPolygon' THEN CAST(geometry.coordinates AS JSON)->0->0 END)"""
BOUNDARY_CENTROIDS_SQL = f"""WITH r AS (SELECT feature_index, properties.shapeName AS shape_name, properties.shapeLevel AS shape_level, geometry.type AS gtype, CAST({RING} AS DOUBLE[][]) AS ring FROM boundaries)
  SELECT feature_index, shape_name, shape_level, CASE WHEN ring IS NOT NULL THEN gtype END AS geometry_type, CAST(len(ring) AS INTEGER) AS vertex_count,
   list_sum(list_transform(ring, lambda p: p[1])) / len(ring) AS centroid_lon, list_sum(list_transform(ring, lambda p: p[2])) / len(ring) AS centroid_lat FROM r"""
PARTICIPATION_BY_AREA_SQL = f"""{W}, r AS (SELECT feature_index, properties.shapeName AS shape_name, properties.shapeLevel AS shape_level, CAST({RING} AS DOUBLE[][]) AS ring FROM boundaries),
  c AS (SELECT 'district' AS shape_level, residence_district AS shape_name, count(*) AS n FROM clean_candidates WHERE residence_district IS NOT NULL GROUP BY 2
        UNION ALL SELECT 'neighborhood', residence_neighborhood, count(*) FROM clean_candidates WHERE residence_neighborhood IS NOT NULL GROUP BY 2)
  SELECT feature_index, r.shape_name, r.shape_level, coalesce(c.n, 0) AS candidates, list_sum(list_transform(ring, lambda p: p[1])) / len(ring) AS centroid_lon,
   list_sum(list_transform(ring, lambda p: p[2])) / len(ring) AS centroid_lat FROM r LEFT JOIN c USING (shape_level, shape_name)"""
LAYERS = f"""r AS (SELECT feature_index, properties.shapeName AS shape_name, geometry.type AS gtype, CAST({RING} AS DOUBLE[][]) AS ring FROM boundaries),
  layers AS (SELECT 'district' AS layer, r.* FROM r WHERE ring IS NOT NULL AND shape_name IN (SELECT residence_district FROM clean_candidates)
     UNION ALL SELECT 'neighborhood', r.* FROM r WHERE ring IS NOT NULL AND shape_name IN (SELECT residence_neighborhood FROM clean_candidates))"""
BOUNDARY_MAP_LAYERS_SQL = f"""{W}, {LAYERS} SELECT layer, feature_index, shape_name, gtype AS geometry_type, CAST(len(ring) AS INTEGER) AS vertex_count,
   list_sum(list_transform(ring, lambda p: p[1])) / len(ring) AS centroid_lon, list_sum(list_transform(ring, lambda p: p[2])) / len(ring) AS centroid_lat FROM layers"""
MAP_CENTER_SQL = f"""{W}, {LAYERS}, pts AS (SELECT unnest(ring) AS p FROM layers)
  SELECT CAST(count(*) AS BIGINT) AS points, avg(p[1]) AS center_lon, avg(p[2]) AS center_lat FROM pts"""
stop = STOP_WORDS
WORD_FREQUENCIES_SQL = f"""{W}, t AS (SELECT unnest(regexp_extract_all(lower(other_total_ineligible_reasons), '\\pL+')) AS term FROM clean_candidates WHERE other_total_ineligible_reasons IS NOT NULL),
  c AS (SELECT term, count(*) AS count FROM t WHERE length(term) >= 3 AND term NOT IN ({", ".join(f"'{w}'" for w in stop)}) GROUP BY 1),
  r AS (SELECT *, CAST(row_number() OVER (ORDER BY count DESC, term COLLATE C) AS INTEGER) AS rank FROM c)
  SELECT term, count, CAST(count AS DOUBLE) / max(count) OVER () AS weight, rank FROM r WHERE rank <= 200"""
PEER_MATCH_RATES_SQL = f"""{W}, p AS (SELECT candidate_id, age, gender, education_level, {BMI} AS bmi FROM clean_candidates), n AS (SELECT count(*) AS total FROM p),
  av AS (SELECT age, count(*) AS c FROM p WHERE age IS NOT NULL GROUP BY 1), bv AS (SELECT bmi, count(*) AS c FROM p WHERE bmi IS NOT NULL GROUP BY 1),
  qa AS (SELECT q.age, sum(av.c) AS m FROM (SELECT DISTINCT age FROM p WHERE age IS NOT NULL) q JOIN av ON av.age BETWEEN q.age - 5 AND q.age + 5 GROUP BY 1),
  qb AS (SELECT q.bmi, sum(bv.c) AS m FROM (SELECT DISTINCT bmi FROM p WHERE bmi IS NOT NULL) q JOIN bv ON bv.bmi BETWEEN q.bmi - 2 AND q.bmi + 2 GROUP BY 1),
  g AS (SELECT gender, count(*) AS m FROM p WHERE gender IS NOT NULL GROUP BY 1), e AS (SELECT education_level, count(*) AS m FROM p WHERE education_level IS NOT NULL GROUP BY 1),
  rates AS (SELECT p.candidate_id, coalesce(100 * CAST(qa.m AS DOUBLE) / n.total, 0) AS a, coalesce(100 * CAST(g.m AS DOUBLE) / n.total, 0) AS gg,
     coalesce(100 * CAST(qb.m AS DOUBLE) / n.total, 0) AS b, coalesce(100 * CAST(e.m AS DOUBLE) / n.total, 0) AS ee
     FROM p CROSS JOIN n LEFT JOIN qa ON p.age = qa.age LEFT JOIN qb ON p.bmi = qb.bmi LEFT JOIN g ON p.gender = g.gender LEFT JOIN e ON p.education_level = e.education_level),
  f AS (SELECT *, list_filter([CASE WHEN a > 20 THEN 'Age group' END, CASE WHEN gg > 40 THEN 'Gender' END, CASE WHEN b > 20 THEN 'BMI category' END, CASE WHEN ee > 20 THEN 'Education level' END], lambda x: x IS NOT NULL) AS found FROM rates)
  SELECT candidate_id, a AS age_match_pct, gg AS gender_match_pct, b AS bmi_match_pct, ee AS education_match_pct,
   CASE WHEN len(found) < 2 THEN list_concat(found, ['Demographic profile', 'Health indicators', 'Geographic region'][1:3 - len(found)]) ELSE found[1:3] END AS common_factors FROM f"""
HEMOGLOBIN_QUARTILE_BINS_SQL = f"""{W}, l AS (SELECT hemoglobin_level AS v FROM clean_candidates WHERE eligibility IS NOT NULL AND hemoglobin_level IS NOT NULL),
  e AS (SELECT min(v) e0, quantile_cont(v, 0.25) e1, quantile_cont(v, 0.5) e2, quantile_cont(v, 0.75) e3, max(v) e4 FROM l)
  SELECT candidate_id, hemoglobin_level, CASE WHEN hemoglobin_level >= e0 AND hemoglobin_level <= e1 THEN 'Q1' WHEN hemoglobin_level > e1 AND hemoglobin_level <= e2 THEN 'Q2'
   WHEN hemoglobin_level > e2 AND hemoglobin_level <= e3 THEN 'Q3' WHEN hemoglobin_level > e3 AND hemoglobin_level <= e4 THEN 'Q4' ELSE 'Q2' END AS hemoglobin_bin FROM clean_candidates, e"""

# Request validation, written against DuckDB's JSON functions.
def _field(name):
    if name == "Taux_dhemoglobine":
        return "coalesce(json_extract_string(body, '$.Taux_dhemoglobine'), json_extract_string(body, '$.hemoglobin_level'))"
    return f"json_extract_string(body, '$.{name}')"
num = {n: f"(CASE WHEN isfinite(TRY_CAST({_field(n)} AS DOUBLE)) THEN TRY_CAST({_field(n)} AS DOUBLE) END)" for n, _, _ in RANGES}
ok = {n: f"({num[n]} IS NOT NULL)" for n in num}
ok["Age"] = f"({num['Age']} IS NOT NULL AND {num['Age']} = floor({num['Age']}))"
codes = [f"CASE WHEN {_field(n)} IS NULL THEN 'missing:{n}' END" for n in REQUIRED_FIELDS]
codes += [f"CASE WHEN {_field(n)} IS NOT NULL AND NOT {ok[n]} THEN 'type:{n}' END" for n, _, _ in RANGES]
codes += [f"CASE WHEN {ok[n]} AND NOT ({num[n]} BETWEEN {lo} AND {hi}) THEN 'range:{n}' END" for n, lo, hi in RANGES]
d = _field("Si_oui_preciser_la_date_du_dernier_don")
codes.append(f"CASE WHEN {_field('A_t_il_elle_deja_donne_le_sang')} IS NOT DISTINCT FROM 'Oui' AND NOT coalesce(regexp_full_match({d}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({d}, '%Y-%m-%d') IS NOT NULL, false) THEN 'last_donation_date' END")
VALIDATE_SCREENING_REQUESTS_SQL = f"""WITH r AS (SELECT DISTINCT request_id, body FROM screening_requests),
  o AS (SELECT request_id, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS obj, CASE WHEN json_valid(body) THEN body END AS body FROM r),
  e AS (SELECT request_id, CASE WHEN NOT obj THEN ['invalid_json'] ELSE list_filter([{", ".join(codes)}], lambda x: x IS NOT NULL) END AS errors FROM o)
  SELECT request_id, len(errors) = 0 AS valid, errors FROM e"""

# Verdicts per form-fill month, the same leading-rule logic as per district.
SCREENING_DRIFT_SQL = f"""{W}, g AS (SELECT candidate_id, CAST(date_trunc('month', form_fill_date) AS DATE) AS form_month,
        {names(PERMANENT_GATES)} AS perm, {names(TEMPORARY_GATES)} AS temp FROM clean_candidates),
  v AS (SELECT form_month, CASE WHEN len(perm) > 0 THEN 'Definitivement Non-eligible' WHEN len(temp) > 0 THEN 'Temporairement Non-eligible' ELSE 'Undecided' END AS verdict,
        CASE WHEN len(perm) > 0 THEN perm WHEN len(temp) > 0 THEN temp END AS rules FROM g),
  c AS (SELECT form_month, verdict, count(*) AS candidates FROM v GROUP BY 1, 2),
  r AS (SELECT form_month, verdict, unnest(rules) AS rule FROM v WHERE rules IS NOT NULL),
  rc AS (SELECT form_month, verdict, rule, count(*) AS n FROM r GROUP BY 1, 2, 3),
  gi AS (SELECT * FROM (VALUES {", ".join(f"('{k}', {v})" for k, v in gate_idx.items())}) t(rule, gate)),
  best AS (SELECT form_month, verdict, rule, n, row_number() OVER (PARTITION BY form_month, verdict ORDER BY n DESC, gate) AS k FROM rc JOIN gi USING (rule))
  SELECT c.form_month, c.verdict, c.candidates, 100 * CAST(c.candidates AS DOUBLE) / sum(c.candidates) OVER (PARTITION BY c.form_month) AS share_pct,
   b.rule AS leading_rule, b.n AS leading_count
  FROM c LEFT JOIN (SELECT * FROM best WHERE k = 1) b ON c.form_month IS NOT DISTINCT FROM b.form_month AND c.verdict = b.verdict"""
