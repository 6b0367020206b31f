"""Reference SQL (DuckDB) for the cohort, report, donation, campaign and summary queries.

Each ``<QUERY>_SQL`` constant runs over the input tables registered as views
under their table names and states the rows the query's job returns; the
tests compare the two.  The as-of date is the jobs' default, 2024-02-01.
"""

from __future__ import annotations

from donorlake.operators.clean import CLEAN_CANDIDATES_CTE, CLEAN_DONATIONS_CTE
from donorlake.operators.reports import PREVALENCE_EIGHT, PREVALENCE_FOUR, TOP_REASONS
from donorlake.schema import REASON_FLAGS

# Shared fragments: the clean-candidate common table, the as-of date, BMI and days since donation.
W = f"WITH {CLEAN_CANDIDATES_CTE}"
BMI = "CASE WHEN height <> 0 THEN weight / ((height / 100.0) * (height / 100.0)) END"


def pct(a, b):
    """100 * a / b as a double; null when b is 0."""
    return f"(100 * CAST({a} AS DOUBLE) / NULLIF({b}, 0))"



INGEST_SCREENING_FORMS_SQL = f"{W} SELECT * FROM clean_candidates"
FILTER_BOUNDS_SQL = f"""{W} SELECT CAST(floor(min(age)) AS BIGINT) AS age_min, CAST(ceil(max(age)) AS BIGINT) AS age_max,
  CAST(floor(min(weight)) AS BIGINT) AS weight_min, CAST(ceil(max(weight)) AS BIGINT) AS weight_max FROM clean_candidates"""
FILTER_COHORT_SQL = f"""{W}, b AS (SELECT floor(min(age)) a0, ceil(max(age)) a1, floor(min(weight)) w0, ceil(max(weight)) w1 FROM clean_candidates)
  SELECT c.* FROM clean_candidates c, b WHERE c.age BETWEEN b.a0 AND b.a1 AND c.weight BETWEEN b.w0 AND b.w1"""
DISTRICT_COUNTS_SQL = f"""{W}, cohort AS (SELECT * FROM clean_candidates WHERE age IS NOT NULL AND weight IS NOT NULL),
  g AS (SELECT residence_district, count(*) AS count FROM cohort GROUP BY 1)
  SELECT residence_district, count, CAST(row_number() OVER (ORDER BY count DESC, residence_district ASC NULLS LAST) AS INTEGER) AS rank FROM g"""
TOP_NEIGHBORHOODS_SQL = f"""{W}, cohort AS (SELECT * FROM clean_candidates WHERE age IS NOT NULL AND weight IS NOT NULL),
  g AS (SELECT residence_neighborhood, count(*) AS count FROM cohort WHERE residence_neighborhood IS NOT NULL GROUP BY 1),
  r AS (SELECT *, CAST(row_number() OVER (ORDER BY count DESC, residence_neighborhood) AS INTEGER) AS rank FROM g)
  SELECT * FROM r WHERE rank <= 20"""
unions = " UNION ALL ".join(f"SELECT '{c}' AS flag, count(*) FILTER (WHERE {c} = 'Oui') AS count FROM ne" for c in REASON_FLAGS)
REJECTION_REASON_COUNTS_SQL = f"""{W}, ne AS (SELECT * FROM clean_candidates WHERE eligibility IS DISTINCT FROM 'Eligible'),
  f AS ({unions}) SELECT flag, count, CAST(row_number() OVER (ORDER BY count DESC, flag) AS INTEGER) AS rank FROM f"""
eight = PREVALENCE_EIGHT
four = PREVALENCE_FOUR
parts = []
for v, spec in (("eight", eight), ("four", four)):
    for i,(n,c) in enumerate(spec):
        parts.append(f"SELECT '{v}' AS variant, '{n}' AS condition, {i} AS pos, {pct(f'count(*) FILTER (WHERE lower({c}) = $$oui$$)', 'count(*)')} AS pct FROM clean_candidates")
CONDITION_PREVALENCE_SQL = f"""{W}, p AS ({' UNION ALL '.join(parts)})
  SELECT variant, condition, pct, CAST(row_number() OVER (PARTITION BY variant ORDER BY pct DESC NULLS LAST, pos) AS INTEGER) AS rank FROM p"""
top = TOP_REASONS
parts = [f"SELECT '{n}' AS reason, {i} AS pos, {pct(f'count(*) FILTER (WHERE lower({c}) = $$oui$$)', 'count(*)')} AS raw FROM ne" for i,(n,c) in enumerate(top)]
TOP_REJECTION_REASONS_SQL = f"""{W}, ne AS (SELECT * FROM clean_candidates WHERE eligibility IS DISTINCT FROM 'Eligible'),
  p AS ({' UNION ALL '.join(parts)}), k AS (SELECT reason, pos, round_even(raw * 10, 0) / 10 AS pct FROM p WHERE raw > 0),
  r AS (SELECT reason, pct, CAST(row_number() OVER (ORDER BY pct DESC, pos) AS INTEGER) AS rank FROM k)
  SELECT * FROM r WHERE rank <= 5"""
parts = [f"""SELECT '{c}' AS flag, count(*) FILTER (WHERE {c} = 'Oui' AND eligibility = 'Eligible') AS eligible,
   count(*) FILTER (WHERE {c} = 'Oui' AND eligibility IS NOT NULL AND eligibility <> 'Eligible') AS not_eligible,
   count(*) FILTER (WHERE {c} = 'Oui' AND eligibility IS NULL) AS unlabelled,
   count(*) FILTER (WHERE {c} = 'Oui') AS total FROM clean_candidates""" for c in REASON_FLAGS]
ELIGIBILITY_BY_CONDITION_SQL = f"{W} {' UNION ALL '.join(parts)}"
bins = [("18-25",18,25),("26-35",25,35),("36-45",35,45),("46-55",45,55),("56+",55,100)]
case = "CASE " + " ".join(f"WHEN age >= {a} AND age < {b} THEN '{n}'" for n,a,b in bins) + " END"
labels = " UNION ALL ".join(f"SELECT '{n}' AS age_bin" for n,_,_ in bins)
AGE_DEMOGRAPHICS_SQL = f"""{W}, b AS (SELECT {case} AS age_bin, eligibility FROM clean_candidates),
  n AS (SELECT count(age_bin) AS total FROM b), g AS (SELECT age_bin, count(*) AS rows, count(*) FILTER (WHERE eligibility = 'Eligible') AS e FROM b WHERE age_bin IS NOT NULL GROUP BY 1),
  l AS ({labels})
  SELECT l.age_bin, {pct('coalesce(g.rows, 0)', 'n.total')} AS share_pct, {pct('g.e', 'g.rows')} AS eligible_pct FROM l LEFT JOIN g USING (age_bin), n"""
GENDER_DEMOGRAPHICS_SQL = f"""{W}, g AS (SELECT gender, count(*) AS n, count(*) FILTER (WHERE eligibility = 'Eligible') AS e FROM clean_candidates WHERE gender IS NOT NULL GROUP BY 1)
  SELECT gender, {pct('n', 'sum(n) OVER ()')} AS share_pct, {pct('e', 'n')} AS eligible_pct FROM g"""
ELIGIBILITY_DISTRIBUTION_SQL = f"""{W}, l AS (SELECT 'Eligible' AS label UNION ALL SELECT 'Temporairement Non-eligible' UNION ALL SELECT 'Definitivement Non-eligible'),
  t AS (SELECT count(eligibility) AS n FROM clean_candidates), g AS (SELECT eligibility AS label, count(*) AS c FROM clean_candidates WHERE eligibility IS NOT NULL GROUP BY 1)
  SELECT l.label, {pct('coalesce(g.c, 0)', 't.n')} AS pct FROM l LEFT JOIN g USING (label), t"""
GENDER_ELIGIBILITY_CROSSTAB_SQL = f"""{W}, r AS (SELECT gender, eligibility FROM clean_candidates WHERE gender IS NOT NULL AND eligibility IS NOT NULL),
  grid AS (SELECT g.gender, e.eligibility FROM (SELECT DISTINCT gender FROM r) g CROSS JOIN (SELECT DISTINCT eligibility FROM r) e),
  c AS (SELECT gender, eligibility, count(*) AS n FROM r GROUP BY 1, 2)
  SELECT grid.gender, grid.eligibility, coalesce(c.n, 0) AS count, {pct('coalesce(c.n, 0)', 'sum(coalesce(c.n, 0)) OVER (PARTITION BY grid.gender)')} AS pct
  FROM grid LEFT JOIN c USING (gender, eligibility)"""
REPEAT_DONATION_RATE_SQL = f"""{W}, m AS (
  SELECT 'gender' AS dimension, gender AS grp, has_donated_before FROM clean_candidates UNION ALL
  SELECT 'age_bin', {case}, has_donated_before FROM clean_candidates UNION ALL
  SELECT 'residence_district', residence_district, has_donated_before FROM clean_candidates)
  SELECT dimension, grp, count(*) AS candidates, {pct("count(*) FILTER (WHERE has_donated_before = 'Oui')", 'count(*)')} AS repeat_pct FROM m WHERE grp IS NOT NULL GROUP BY 1, 2"""
NAMED_SUBSET_SIZES_SQL = f"""{W}, t AS (SELECT count(*) AS n FROM clean_candidates), s AS (
  SELECT 'eligible' AS subset, count(*) FILTER (WHERE eligibility = 'Eligible') AS rows FROM clean_candidates UNION ALL
  SELECT 'not_eligible', count(*) FILTER (WHERE eligibility IS DISTINCT FROM 'Eligible') FROM clean_candidates UNION ALL
  SELECT 'age_16_80', count(*) FILTER (WHERE age BETWEEN 16 AND 80) FROM clean_candidates UNION ALL
  SELECT 'bmi_15_40', count(*) FILTER (WHERE {BMI} BETWEEN 15 AND 40) FROM clean_candidates UNION ALL
  SELECT 'has_feedback', count(other_total_ineligible_reasons) FROM clean_candidates)
  SELECT subset, rows, {pct('rows', 't.n')} AS pct FROM s, t"""
CANDIDATE_BINS_SQL = f"""{W}, b AS (SELECT candidate_id, age, {BMI} AS bmi FROM clean_candidates)
  SELECT candidate_id, bmi,
   CASE WHEN age >= 18 AND age <= 25 THEN '18-25' WHEN age > 25 AND age <= 35 THEN '26-35' WHEN age > 35 AND age <= 45 THEN '36-45' WHEN age > 45 AND age <= 60 THEN '46-59' END AS donor_age_bin,
   {case} AS population_age_bin,
   CASE WHEN age > 0 AND age <= 25 THEN 'Young' WHEN age > 25 AND age <= 35 THEN 'Young Adult' WHEN age > 35 AND age <= 45 THEN 'Middle Age' WHEN age > 45 AND age <= 55 THEN 'Senior Adult' WHEN age > 55 THEN 'Elderly' END AS model_age_bin,
   CASE WHEN bmi > 0 AND bmi <= 18.5 THEN 'Underweight' WHEN bmi > 18.5 AND bmi <= 25 THEN 'Normal' WHEN bmi > 25 AND bmi <= 30 THEN 'Overweight' WHEN bmi > 30 THEN 'Obese' END AS bmi_category
  FROM b"""
DISTINCT_VALUES_SQL = f"""{W}, m AS (
  SELECT 'gender' AS field, gender AS value FROM clean_candidates UNION ALL
  SELECT 'residence_district', residence_district FROM clean_candidates UNION ALL
  SELECT 'eligibility', eligibility FROM clean_candidates UNION ALL
  SELECT 'profession_lower', lower(profession) FROM clean_candidates UNION ALL
  SELECT 'district_lower', lower(residence_district) FROM clean_candidates UNION ALL
  SELECT 'neighborhood_lower', lower(residence_neighborhood) FROM clean_candidates),
  d AS (SELECT DISTINCT field, value FROM m WHERE value IS NOT NULL)
  SELECT field, value, CAST(row_number() OVER (PARTITION BY field ORDER BY value COLLATE C) AS INTEGER) AS rank FROM d"""
DASHBOARD_OVERVIEW_SQL = f"""{W}, c AS (SELECT count(*) AS candidates FROM clean_candidates),
  d AS (SELECT count(*) AS donations, count(*) FILTER (WHERE gender = 'M') AS m, count(*) FILTER (WHERE gender = 'F') AS f,
        count(*) FILTER (WHERE donation_type = 'B') AS b, count(*) FILTER (WHERE donation_type = 'F') AS fa FROM donations)
  SELECT candidates, donations, {pct('donations', 'candidates')} AS conversion_pct, {pct('m', 'donations')} AS male_pct,
   {pct('f', 'donations')} AS female_pct, {pct('b', 'donations')} AS voluntary_pct, {pct('fa', 'donations')} AS family_pct FROM c, d"""
PREVIEW_ROWS_SQL = f"""{W} SELECT *, CAST(row_number() OVER (ORDER BY candidate_id) AS INTEGER) AS rank FROM clean_candidates ORDER BY candidate_id LIMIT 5"""
WD = f"WITH {CLEAN_CANDIDATES_CTE}, {CLEAN_DONATIONS_CTE}"
INGEST_DONATION_RECORDS_SQL = f"{WD} SELECT * FROM clean_donations"
DAILY_DONATIONS_SQL = f"{WD} SELECT donation_date, count(*) AS count FROM clean_donations WHERE donation_date IS NOT NULL GROUP BY 1"
VALUE_COUNTS_SQL = f"""{WD}, m AS (
  SELECT 'blood_group' AS column_name, blood_group AS value FROM clean_donations UNION ALL
  SELECT 'donation_type', donation_type FROM clean_donations UNION ALL
  SELECT 'kell', kell FROM clean_donations UNION ALL
  SELECT 'age_group', age_group FROM clean_donations UNION ALL
  SELECT 'gender', gender FROM clean_candidates UNION ALL
  SELECT 'eligibility', eligibility FROM clean_candidates),
  g AS (SELECT column_name, value, count(*) AS count FROM m WHERE value IS NOT NULL GROUP BY 1, 2)
  SELECT column_name, value, count, {pct('count', 'sum(count) OVER (PARTITION BY column_name)')} AS share_pct,
   CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value COLLATE C) AS INTEGER) AS rank FROM g"""
MENSTRUAL_FLAG_SQL = f"""{W} SELECT candidate_id, CAST(DATE '2024-02-01' - last_menstrual_date AS INTEGER) AS days_since_period,
  CASE WHEN gender = 'Femme' THEN CASE WHEN DATE '2024-02-01' - last_menstrual_date < 14 THEN 'Oui' ELSE 'Non' END END AS menstrual_flag FROM clean_candidates"""
CHANNEL_CONVERSION_SQL = """WITH s AS (SELECT lower(trim(channel)) AS k, trim(channel) AS spelling, count(*) AS n, sum(impressions) AS i, sum(conversions) AS c FROM campaign_stats GROUP BY 1, 2),
  g AS (SELECT k, arg_min(spelling, (-n, spelling)) AS channel, CAST(sum(n) AS BIGINT) AS reports, CAST(coalesce(sum(i), 0) AS BIGINT) AS impressions, CAST(coalesce(sum(c), 0) AS BIGINT) AS conversions FROM s GROUP BY 1)
  SELECT channel, reports, impressions, conversions, 100 * CAST(conversions AS DOUBLE) / NULLIF(impressions, 0) AS conversion_pct FROM g"""
CAMPAIGN_ROI_SQL = """WITH s AS (SELECT lower(trim(channel)) AS k, trim(channel) AS spelling, count(*) AS n, sum(cost) AS cost, sum(conversions) AS c FROM campaign_stats GROUP BY 1, 2),
  g AS (SELECT k, arg_min(spelling, (-n, spelling)) AS channel, coalesce(sum(cost), 0) AS cost, CAST(coalesce(sum(c), 0) AS BIGINT) AS conversions FROM s GROUP BY 1)
  SELECT channel, cost, conversions, CASE WHEN conversions <> 0 THEN cost / conversions END AS cost_per_conversion,
   CASE WHEN cost <> 0 THEN (conversions * 25.0 - cost) / cost END AS roi FROM g"""
WEIGHT_HEMOGLOBIN_GRID_SQL = f"""{W} SELECT CAST(floor(weight / 5.0) * 5.0 AS DOUBLE) AS weight_start, CAST(floor(hemoglobin_level / 0.5) * 0.5 AS DOUBLE) AS hemoglobin_start, count(*) AS count
  FROM clean_candidates WHERE weight IS NOT NULL AND hemoglobin_level IS NOT NULL GROUP BY 1, 2"""
HEMOGLOBIN_EDGES_SQL = f"""{W}, l AS (SELECT hemoglobin_level AS v FROM clean_candidates WHERE eligibility IS NOT NULL AND hemoglobin_level IS NOT NULL),
  q AS (SELECT min(v) e0, quantile_cont(v, 0.25) e1, quantile_cont(v, 0.5) e2, quantile_cont(v, 0.75) e3, max(v) e4 FROM l)
  SELECT 0 AS edge_index, e0 AS value FROM q UNION ALL SELECT 1, e1 FROM q UNION ALL SELECT 2, e2 FROM q UNION ALL SELECT 3, e3 FROM q UNION ALL SELECT 4, e4 FROM q"""
DESCRIBE_NUMERIC_SQL = f"""{W}, m AS (
  SELECT 'age' AS column_name, CAST(age AS DOUBLE) AS v FROM clean_candidates UNION ALL
  SELECT 'height', height FROM clean_candidates UNION ALL SELECT 'weight', weight FROM clean_candidates UNION ALL
  SELECT 'hemoglobin_level', hemoglobin_level FROM clean_candidates)
  SELECT column_name, count(v) AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
   quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max FROM m GROUP BY 1"""
DENSITY_HISTOGRAM_SQL = f"""{W}, m AS (SELECT 'All' AS grp, hemoglobin_level AS v FROM clean_candidates WHERE hemoglobin_level IS NOT NULL UNION ALL
  SELECT gender, hemoglobin_level FROM clean_candidates WHERE hemoglobin_level IS NOT NULL AND gender IN ('Homme', 'Femme')),
  g AS (SELECT grp, floor(v / 0.5) * 0.5 AS bin_start, count(*) AS count FROM m GROUP BY 1, 2)
  SELECT grp, CAST(bin_start AS DOUBLE) AS bin_start, count, count / (sum(count) OVER (PARTITION BY grp) * 0.5) AS density FROM g"""
DONATION_TRENDS_SQL = f"""{WD}, d AS (SELECT * FROM clean_donations WHERE donation_date IS NOT NULL),
  m AS (SELECT 'gender' AS dimension, gender AS grp, CAST(date_trunc('month', donation_date) AS DATE) AS month FROM d UNION ALL
        SELECT 'donation_type', donation_type, CAST(date_trunc('month', donation_date) AS DATE) FROM d),
  g AS (SELECT dimension, grp, month, count(*) AS count FROM m GROUP BY 1, 2, 3),
  r AS (SELECT *, CAST(row_number() OVER (PARTITION BY dimension, grp ORDER BY count DESC, month) AS INTEGER) AS rank FROM g)
  SELECT dimension, grp, month, count, rank, rank = 1 AS is_peak FROM r"""
RETENTION_COHORTS_SQL = f"""{WD}, dm AS (SELECT DISTINCT donor_id, CAST(date_trunc('month', donation_date) AS DATE) AS month FROM clean_donations WHERE donor_id IS NOT NULL AND donation_date IS NOT NULL),
  c AS (SELECT donor_id, min(month) AS cohort_month FROM dm GROUP BY 1),
  cells AS (SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, dm.month) AS INTEGER) AS months_since FROM dm JOIN c USING (donor_id)),
  g AS (SELECT cohort_month, months_since, count(*) AS donors FROM cells GROUP BY 1, 2)
  SELECT cohort_month, months_since, donors, max(CASE WHEN months_since = 0 THEN donors END) OVER (PARTITION BY cohort_month) AS cohort_size,
   100 * CAST(donors AS DOUBLE) / max(CASE WHEN months_since = 0 THEN donors END) OVER (PARTITION BY cohort_month) AS retention_pct FROM g"""
GROUP_PROFESSIONS_SQL = f"""{W}, lk AS (SELECT profession, arg_max(profession_group, list_position) AS profession_group FROM profession_groups GROUP BY 1)
  SELECT c.candidate_id, c.profession, CASE WHEN c.profession IS NULL OR c.profession = '' THEN 'Autres' ELSE coalesce(lk.profession_group, 'Autres') END AS profession_group
  FROM clean_candidates c LEFT JOIN lk USING (profession)"""
STANDARDIZE_FEATURES_SQL = f"""{W}, s AS (SELECT avg(age) ma, stddev_pop(age) sa, avg(weight) mw, stddev_pop(weight) sw, avg(hemoglobin_level) mh, stddev_pop(hemoglobin_level) sh FROM clean_candidates)
  SELECT candidate_id, (age - ma) / NULLIF(sa, 0) AS age_z, (weight - mw) / NULLIF(sw, 0) AS weight_z, (hemoglobin_level - mh) / NULLIF(sh, 0) AS hemoglobin_z FROM clean_candidates, s"""


# Distribution summaries: histograms, correlations and density curves.
HISTOGRAMS_SQL = f"""{W}, m AS (
  SELECT 'hemoglobin_by_gender' AS spec, gender AS grp, hemoglobin_level AS v, 30 AS bins FROM clean_candidates WHERE gender IN ('Homme', 'Femme')
  UNION ALL SELECT 'weight', 'All', weight, 50 FROM clean_candidates
  UNION ALL SELECT 'age', 'All', CAST(age AS DOUBLE), 20 FROM clean_candidates
  UNION ALL SELECT 'age_by_label', eligibility, CAST(age AS DOUBLE), 20 FROM clean_candidates
  UNION ALL SELECT 'bmi_by_label', eligibility, ({BMI}), 25 FROM clean_candidates),
  v AS (SELECT * FROM m WHERE v IS NOT NULL AND grp IS NOT NULL),
  b AS (SELECT spec, min(v) AS lo, max(v) AS hi, CASE WHEN max(v) > min(v) THEN any_value(bins) ELSE 1 END AS nb,
        (max(v) - min(v)) / any_value(bins) AS width FROM v GROUP BY spec),
  c AS (SELECT v.spec, v.grp, CASE WHEN width > 0 THEN least(CAST(floor((v.v - lo) / width) AS INTEGER), nb - 1) ELSE 0 END AS bin,
        count(*) AS n FROM v JOIN b USING (spec) GROUP BY 1, 2, 3),
  grid AS (SELECT g.spec, g.grp, b.lo, b.hi, b.nb, b.width, CAST(unnest(range(b.nb)) AS INTEGER) AS bin
           FROM (SELECT DISTINCT spec, grp FROM v) g JOIN b USING (spec))
  SELECT spec, grp, bin,
   CASE WHEN width > 0 THEN CASE WHEN bin >= nb THEN hi ELSE lo + bin * width END ELSE lo END AS bin_start,
   CASE WHEN width > 0 THEN CASE WHEN bin + 1 >= nb THEN hi ELSE lo + (bin + 1) * width END ELSE lo END AS bin_end,
   coalesce(n, 0) AS count FROM grid LEFT JOIN c USING (spec, grp, bin)"""
_measures = ["age", "height", "weight", "hemoglobin_level", "is_eligible"]
kept = " UNION ALL ".join(
    f"SELECT '{c}' AS var FROM clean_candidates HAVING count(DISTINCT {c}) > 2 AND CAST(count({c}) AS DOUBLE) / count(*) >= 0.5"
    for c in _measures)
long = " UNION ALL ".join(f"SELECT candidate_id, '{c}' AS var, CAST({c} AS DOUBLE) AS x FROM clean_candidates" for c in _measures)
CORRELATION_MATRIX_SQL = f"""{W}, kept AS ({kept} UNION ALL SELECT 'bmi'),
  m AS ({long} UNION ALL SELECT candidate_id, 'bmi', ({BMI}) FROM clean_candidates),
  k AS (SELECT m.* FROM m JOIN kept USING (var)),
  p AS (SELECT a.var AS var_a, b.var AS var_b, regr_count(a.x, b.x) AS n, regr_sxy(a.x, b.x) AS sxy,
        regr_sxx(a.x, b.x) AS sxx, regr_syy(a.x, b.x) AS syy FROM k a JOIN k b USING (candidate_id) GROUP BY 1, 2)
  SELECT var_a, var_b, CAST(n AS BIGINT) AS n,
   CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN CASE WHEN var_a = var_b THEN 1.0 ELSE sxy / sqrt(sxx * syy) END END AS corr FROM p"""
KDE_CURVES_SQL = f"""{W}, m AS (SELECT 'All' AS grp, hemoglobin_level AS v FROM clean_candidates WHERE hemoglobin_level IS NOT NULL
   UNION ALL SELECT gender, hemoglobin_level FROM clean_candidates WHERE hemoglobin_level IS NOT NULL AND gender IN ('Homme', 'Femme')),
  s AS (SELECT grp, count(*) AS n, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi FROM m GROUP BY grp
        HAVING count(*) >= 2 AND stddev_samp(v) > 0 AND max(v) > min(v)),
  g AS (SELECT grp, n, sd * pow(CAST(n AS DOUBLE), -0.2) AS h, lo, hi, unnest(range(100)) AS i FROM s),
  x AS (SELECT *, lo + i * (hi - lo) / 99 AS x FROM g)
  SELECT x.grp, CAST(i AS INTEGER) AS point_index, x.x, sum(exp(-0.5 * ((x.x - m.v) / h) * ((x.x - m.v) / h))) / (n * h * sqrt(2 * pi())) AS density
  FROM x JOIN m USING (grp) GROUP BY x.grp, i, x.x, n, h"""
