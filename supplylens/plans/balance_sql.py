"""Reference SQL (DuckDB) for stock against need, the facility register and reporting lapses."""

_RECORDS = """records AS (
    SELECT DISTINCT country, period, snl1, snl2, facility_cd, facility, datim_code, product_category, product, sku, pack_size,
        soh, ami, mos, facility_mapped, source
    FROM stock)"""

_DATED = "regexp_full_match(period, '[0-9]{4}-(0[1-9]|1[0-2])')"
_MONTH = "CAST(substr(period, 1, 4) AS INT) * 12 + CAST(substr(period, 6, 2) AS INT) - 1"


def _label(number: str) -> str:
    return f"printf('%04d-%02d', ({number}) // 12, ({number}) % 12 + 1)"


DISTRICT_REDISTRIBUTION_SQL = f"""
WITH {_RECORDS}, lines AS (
    SELECT r.*, greatest(min_months * ami - soh, 0) AS short, greatest(soh - max_months * ami, 0) AS over
    FROM records r JOIN stock_policy USING (country)
    WHERE snl2 IS NOT NULL AND soh IS NOT NULL AND ami IS NOT NULL AND min_months IS NOT NULL AND max_months IS NOT NULL)
SELECT country, snl1, snl2, product, period, sum(short) AS shortage, sum(over) AS surplus, least(sum(short), sum(over)) AS movable
FROM lines GROUP BY ALL HAVING sum(short) > 0
"""

_POSITION = f"""{_RECORDS}, reports AS (
    SELECT country, facility_cd, product, {_MONTH} AS month, sum(soh) AS soh, sum(soh) FILTER (ami IS NOT NULL) AS soh_used, sum(ami) AS ami
    FROM records WHERE soh IS NOT NULL AND {_DATED} GROUP BY ALL
), offered AS (
    SELECT *, month + late AS now FROM reports, (SELECT unnest([0, 1, 2]) AS late) WHERE month + late <= (SELECT max(month) FROM reports)
), latest AS (
    SELECT * FROM offered QUALIFY row_number() OVER (PARTITION BY country, facility_cd, product, now ORDER BY month DESC) = 1
), position AS (
    SELECT country, product, {_label("now")} AS period, sum(soh) AS soh, sum(CASE WHEN late > 0 THEN soh ELSE 0 END) AS soh_carried,
        count(*) AS facilities, count(*) FILTER (late > 0) AS facilities_carried, sum(soh_used) / nullif(sum(ami), 0) AS mos
    FROM latest GROUP BY country, product, now)"""

NATIONAL_STOCK_POSITION_SQL = f"WITH {_POSITION} SELECT * FROM position"

TLD_RESUPPLY_NEED_SQL = f"""
WITH {_POSITION}, patients AS (
    SELECT CASE WHEN snu1 IN ('Ghana', 'Mali') THEN snu1 ELSE operatingunit END AS country, period, coalesce(sum(value), 0) AS patients
    FROM indicators WHERE regexp_full_match(period, 'FY[0-9]{{2}}Q[1-4]') GROUP BY ALL
), held AS (
    SELECT country, printf('FY%02d', (CAST(substr(period, 3, 2) AS INT) + CAST(substr(period, 6, 2) = '12' AS INT)) % 100)
            || CASE substr(period, 6, 2) WHEN '12' THEN 'Q1' WHEN '03' THEN 'Q2' WHEN '06' THEN 'Q3' ELSE 'Q4' END AS period,
        sum(soh * CASE WHEN contains(product, ' 28 ') OR contains(product, ' 30 ') THEN 1 WHEN contains(product, ' 90 ') THEN 3 WHEN contains(product, ' 180 ') THEN 6 ELSE 0 END) AS stock_mot
    FROM position WHERE contains(product, 'Dolutegravir/Lamivudine/Tenofovir') AND substr(period, 6, 2) IN ('03', '06', '09', '12') GROUP BY ALL)
SELECT country, period, patients, stock_mot, patients * max_months AS target_mot,
    CASE WHEN patients * max_months - stock_mot < 0 THEN 0 ELSE patients * max_months - stock_mot END AS order_mot
FROM patients LEFT JOIN held USING (country, period) LEFT JOIN stock_policy USING (country)
WHERE country <> 'West Africa Region'
"""

FACILITY_REGISTER_SQL = r"""
WITH RECURSIVE seen AS (
    SELECT DISTINCT country, facility_cd, nullif(lower(regexp_replace(datim_code, '^\s+|\s+$', '', 'g')), '') AS uid,
        nullif(lower(regexp_replace(snl1, '^\s+|\s+$', '', 'g')), '') AS a, nullif(lower(regexp_replace(snl2, '^\s+|\s+$', '', 'g')), '') AS b,
        nullif(lower(regexp_replace(facility, '^\s+|\s+$', '', 'g')), '') AS c
    FROM stock
), codes AS (SELECT country, facility_cd, count(uid) AS uids FROM seen GROUP BY ALL
), links AS (
    SELECT DISTINCT x.country, x.facility_cd AS one, y.facility_cd AS other
    FROM seen x JOIN seen y USING (country) JOIN codes p ON p.country = x.country AND p.facility_cd = x.facility_cd
        JOIN codes q ON q.country = y.country AND q.facility_cd = y.facility_cd
    WHERE x.uid = y.uid OR (x.a = y.a AND x.b = y.b AND x.c = y.c AND (p.uids = 0 OR q.uids = 0))
), reached AS (
    SELECT country, facility_cd, facility_cd AS other FROM codes
    UNION SELECT r.country, r.facility_cd, l.other FROM reached r JOIN links l ON l.country = r.country AND l.one = r.other
), placed AS (SELECT country, facility_cd, min(other) AS register_cd FROM reached GROUP BY ALL
), sizes AS (
    SELECT country, register_cd, count(DISTINCT facility_cd) AS codes, count(DISTINCT uid) AS site_uids FROM placed JOIN seen USING (country, facility_cd) GROUP BY ALL)
SELECT country, facility_cd, register_cd, codes, site_uids FROM placed JOIN sizes USING (country, register_cd)
"""

REPORTING_LAPSE_ALERTS_SQL = f"""
WITH months AS (SELECT DISTINCT country, facility_cd, {_MONTH} AS month FROM stock WHERE {_DATED}
), following AS (SELECT *, lead(month) OVER (PARTITION BY country, facility_cd ORDER BY month) AS resumed FROM months
), lapses AS (SELECT *, coalesce(resumed - 1, (SELECT max(month) FROM months)) - month AS silent_months FROM following)
SELECT country, facility_cd, {_label("month")} AS last_period, silent_months, CASE WHEN resumed IS NOT NULL THEN {_label("resumed")} END AS resumed_period
FROM lapses WHERE silent_months >= 3
"""

SQL = {
    "district_redistribution": DISTRICT_REDISTRIBUTION_SQL,
    "national_stock_position": NATIONAL_STOCK_POSITION_SQL,
    "tld_resupply_need": TLD_RESUPPLY_NEED_SQL,
    "facility_register": FACILITY_REGISTER_SQL,
    "reporting_lapse_alerts": REPORTING_LAPSE_ALERTS_SQL,
}
