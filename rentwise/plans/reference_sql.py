"""Reference SQL (DuckDB dialect) stating what the warehouse queries return.

Each constant is one SQL statement over the input tables registered as
views under their names (``listing_scrapes``, ``lga_codes``,
``lga_suburbs``, ``census_persons``, ``census_medians``). The tests run
them in DuckDB and compare with the Spark jobs. They are written the
direct way (a range join for point-in-time lookups, window functions over
whole groups) because they only check results on small data.
"""

from __future__ import annotations


def rounded(num: str, den: str, scale: int = 0, places: int = 2) -> str:
    """SQL for num / den rounded half away from zero, computed exactly in integers."""
    n = f"CAST(({num}) * {10**scale} AS HUGEINT)"
    d = f"CAST(({den}) * {10**scale} AS HUGEINT)"
    return (
        f"(CASE WHEN {d} = 0 THEN NULL ELSE "
        f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -1 ELSE 1 END) * "
        f"((2 * abs({n}) * {10**places} + abs({d})) // (2 * abs({d}))) / {float(10**places)} END)"
    )


PRICE_TEXT = "trim(replace(replace(price, '$', ''), ',', ''))"

RAW_CTE = f"""
raw AS (
    SELECT listing_id, scrape_id, scraped_date, host_id, host_name, host_since, host_is_superhost,
           host_neighbourhood, listing_neighbourhood, property_type, room_type, accommodates,
           CASE WHEN regexp_full_match({PRICE_TEXT}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                THEN CAST(round(CAST({PRICE_TEXT} AS DECIMAL(38,10)), 2) AS DECIMAL(32,2)) END AS price,
           has_availability, availability_30, number_of_reviews, review_scores_rating, review_scores_accuracy,
           review_scores_cleanliness, review_scores_checkin, review_scores_communication, review_scores_value,
           replace(source_file, '.csv', '') AS load_month
    FROM listing_scrapes
)"""

SCORES = [
    "review_scores_rating",
    "review_scores_accuracy",
    "review_scores_cleanliness",
    "review_scores_checkin",
    "review_scores_communication",
    "review_scores_value",
]

_score_cols = ",\n           ".join(f"CASE WHEN isnan({s}) THEN NULL ELSE CAST({s} AS DECIMAL(12,4)) END AS {s}" for s in SCORES)

SILVER_CTES = f"""{RAW_CTE},
silver_listings AS (
    SELECT md5(CAST(listing_id AS VARCHAR) || '-' || scraped_date) AS id, listing_id, scrape_id,
           CAST(strptime(scraped_date, '%Y-%m-%d') AS DATE) AS scraped_date, host_id, price, has_availability,
           CAST(CASE WHEN isnan(availability_30) THEN NULL ELSE round_even(availability_30, 0) END AS INTEGER) AS availability_30,
           CAST(CASE WHEN isnan(number_of_reviews) THEN NULL ELSE round_even(number_of_reviews, 0) END AS INTEGER) AS number_of_reviews,
           {_score_cols}
    FROM raw
),
silver_host AS (
    SELECT host_id, coalesce(trim(nullif(host_name, 'NaN')), 'Unknown') AS host_name,
           CAST(try_strptime(nullif(host_since, 'NaN'), '%d/%m/%Y') AS DATE) AS host_since,
           nullif(host_is_superhost, 'NaN') AS host_is_superhost,
           trim(nullif(host_neighbourhood, 'NaN')) AS host_neighbourhood,
           CAST(strptime(scraped_date, '%Y-%m-%d') AS DATE) AS scraped_date
    FROM raw
),
silver_property AS (
    SELECT listing_id, CAST(strptime(scraped_date, '%Y-%m-%d') AS DATE) AS scraped_date,
           trim(listing_neighbourhood) AS listing_neighbourhood, trim(property_type) AS property_type,
           trim(room_type) AS room_type, accommodates, host_id
    FROM raw
)"""

HISTORY_CTES = f"""{SILVER_CTES},
host_pick AS (
    SELECT *, row_number() OVER (PARTITION BY host_id, scraped_date ORDER BY host_name DESC NULLS LAST,
               host_since DESC NULLS LAST, host_is_superhost DESC NULLS LAST, host_neighbourhood DESC NULLS LAST) AS rn
    FROM silver_host
),
host_history AS (
    SELECT host_id, host_name, host_since, host_is_superhost, host_neighbourhood, scraped_date AS valid_from,
           lead(scraped_date) OVER (PARTITION BY host_id ORDER BY scraped_date) AS valid_to
    FROM host_pick WHERE rn = 1
),
property_pick AS (
    SELECT *, row_number() OVER (PARTITION BY listing_id, scraped_date ORDER BY listing_neighbourhood DESC NULLS LAST,
               property_type DESC NULLS LAST, room_type DESC NULLS LAST, accommodates DESC NULLS LAST) AS rn
    FROM silver_property
),
property_history AS (
    SELECT listing_id, listing_neighbourhood, property_type, room_type, accommodates, scraped_date AS valid_from,
           lead(scraped_date) OVER (PARTITION BY listing_id ORDER BY scraped_date) AS valid_to
    FROM property_pick WHERE rn = 1
)"""

STAR_CTES = f"""{HISTORY_CTES},
fact AS (
    SELECT listing_id, host_id, scraped_date, price, availability_30, number_of_reviews,
           {", ".join(SCORES)},
           CASE WHEN has_availability = 't' THEN 1 ELSE 0 END AS has_availability
    FROM silver_listings
),
dim_host AS (
    SELECT host_id, host_name, host_since, CASE WHEN host_is_superhost = 't' THEN 1 ELSE 0 END AS host_is_superhost,
           host_neighbourhood, CAST(valid_from AS TIMESTAMP) AS valid_from, CAST(valid_to AS TIMESTAMP) AS valid_to
    FROM host_history
),
dim_property AS (
    SELECT md5(CAST(listing_id AS VARCHAR) || '-' || strftime(valid_from, '%Y-%m-%d')) AS property_id, listing_id,
           property_type, room_type, accommodates, listing_neighbourhood,
           CAST(valid_from AS TIMESTAMP) AS valid_from, CAST(valid_to AS TIMESTAMP) AS valid_to
    FROM property_history
),
enriched AS (
    SELECT f.*, h.host_name, h.host_is_superhost, h.host_neighbourhood, h.host_since, p.property_id,
           p.listing_neighbourhood, p.property_type, p.room_type, p.accommodates
    FROM fact f
    LEFT JOIN dim_host h ON f.host_id = h.host_id AND h.valid_from <= f.scraped_date
         AND (h.valid_to IS NULL OR f.scraped_date < h.valid_to)
    LEFT JOIN dim_property p ON f.listing_id = p.listing_id AND p.valid_from <= f.scraped_date
         AND (p.valid_to IS NULL OR f.scraped_date < p.valid_to)
)"""

LOOKUP_CTES = """
silver_lga_codes AS (SELECT CAST(lga_code AS VARCHAR) AS lga_code, trim(lga_name) AS lga_name FROM lga_codes),
silver_lga_suburbs AS (
    SELECT md5(lga_name || '-' || suburb_name) AS suburb_id,
           array_to_string(list_transform(regexp_extract_all(lower(lga_name), '([\\pL\\pN]+|[^\\pL\\pN]+)'),
               lambda x: upper(x[1]) || x[2:]), '') AS lga_name,
           array_to_string(list_transform(regexp_extract_all(lower(suburb_name), '([\\pL\\pN]+|[^\\pL\\pN]+)'),
               lambda x: upper(x[1]) || x[2:]), '') AS suburb_name
    FROM lga_suburbs
),
dim_lga_suburb AS (
    SELECT s.suburb_id, c.lga_code, s.lga_name, s.suburb_name
    FROM silver_lga_suburbs s JOIN silver_lga_codes c ON s.lga_name = c.lga_name
)"""

ACTIVE = "has_availability = 1"
REVENUE = "(30 - availability_30) * price"


def _kpi_groups(keys: str, stays_filter: str, superhost: str) -> str:
    return f"""
kpi AS (
    SELECT {keys}, date_trunc('month', scraped_date) AS m,
           count(*) AS n_rows, count(*) FILTER (WHERE {ACTIVE}) AS n_active,
           min(price) FILTER (WHERE {ACTIVE}) AS min_active_price,
           max(price) FILTER (WHERE {ACTIVE}) AS max_active_price,
           quantile_cont(CAST(price AS DOUBLE), 0.5) FILTER (WHERE {ACTIVE}) AS median_active_price,
           sum(price) FILTER (WHERE {ACTIVE}) AS ps, count(price) FILTER (WHERE {ACTIVE}) AS pn,
           count(DISTINCT host_id) AS distinct_hosts,
           {superhost} AS supers,
           sum(review_scores_rating) FILTER (WHERE {ACTIVE}) AS rs, count(review_scores_rating) FILTER (WHERE {ACTIVE}) AS rn,
           sum(30 - availability_30) FILTER (WHERE {stays_filter}) AS total_stays,
           sum({REVENUE}) FILTER (WHERE {ACTIVE}) AS vs, count({REVENUE}) FILTER (WHERE {ACTIVE}) AS vn
    FROM enriched GROUP BY ALL
)"""


def _kpi_select(keys: str, corrected: bool, window: str) -> str:
    rate = rounded("100 * n_active", "n_rows")
    if not corrected:
        rate = f"CASE WHEN n_active > 0 THEN {rate} END"
        superhost = f"CASE WHEN supers = 1 THEN {rounded('100', 'distinct_hosts')} ELSE 0.0 END"
    else:
        superhost = rounded("100 * supers", "distinct_hosts")
    inactive = "(n_rows - n_active)"
    return f"""
SELECT {keys}, strftime(m, '%m/%Y') AS month_year,
       {rate} AS active_listing_rate, min_active_price, max_active_price, median_active_price,
       {rounded('ps', 'pn', 2)} AS avg_active_price, distinct_hosts, {superhost} AS superhost_rate,
       {rounded('rs', 'rn', 4)} AS avg_active_review_score,
       {rounded(f'100 * (n_active - lag(n_active) OVER {window})', f'lag(n_active) OVER {window}')} AS percentage_change_active_listings,
       {rounded(f'100 * ({inactive} - lag({inactive}) OVER {window})', f'lag({inactive}) OVER {window}')} AS percentage_change_inactive_listings,
       total_stays, {rounded('vs', 'vn', 2)} AS avg_estimated_revenue_per_active_listing
FROM kpi"""


MART_LISTING_NEIGHBOURHOOD_SQL = (
    "WITH " + STAR_CTES + "," + _kpi_groups("listing_neighbourhood", "TRUE", f"max(CASE WHEN host_is_superhost = 1 THEN 1 END)")
    + _kpi_select("listing_neighbourhood", False, "(PARTITION BY listing_neighbourhood ORDER BY strftime(m, '%m/%Y'))")
)

MART_LISTING_NEIGHBOURHOOD_CORRECTED_SQL = (
    "WITH " + STAR_CTES + "," + _kpi_groups("listing_neighbourhood", ACTIVE, "count(DISTINCT CASE WHEN host_is_superhost = 1 THEN host_id END)")
    + _kpi_select("listing_neighbourhood", True, "(PARTITION BY listing_neighbourhood ORDER BY m)")
)

_TYPE_KEYS = "property_type, room_type, accommodates, listing_neighbourhood"

MART_PROPERTY_TYPE_SQL = (
    "WITH " + STAR_CTES + "," + _kpi_groups(_TYPE_KEYS, "TRUE", "max(CASE WHEN host_is_superhost = 1 THEN 1 END)")
    + _kpi_select(_TYPE_KEYS, False, "(PARTITION BY property_type, room_type, accommodates ORDER BY strftime(m, '%m/%Y'), listing_neighbourhood NULLS LAST)")
)

MART_PROPERTY_TYPE_CORRECTED_SQL = (
    "WITH " + STAR_CTES + "," + _kpi_groups(_TYPE_KEYS, ACTIVE, "count(DISTINCT CASE WHEN host_is_superhost = 1 THEN host_id END)")
    + _kpi_select(_TYPE_KEYS, True, f"(PARTITION BY {_TYPE_KEYS} ORDER BY m)")
)


def _host_mart(corrected: bool) -> str:
    if corrected:
        join = "lower(trim(e.host_neighbourhood)) = lower(trim(s.suburb_name))"
        revenue = f"CASE WHEN {ACTIVE} THEN {REVENUE} END"
    else:
        join = "e.host_neighbourhood = s.suburb_name"
        revenue = REVENUE
    return f"""WITH {STAR_CTES}, {LOOKUP_CTES},
g AS (
    SELECT strftime(e.scraped_date, '%m/%Y') AS month_year, s.lga_name AS host_neighbourhood_lga,
           count(DISTINCT e.host_id) AS distinct_hosts, sum({revenue}) AS vs, count({revenue}) AS vn
    FROM enriched e LEFT JOIN silver_lga_suburbs s ON {join}
    GROUP BY ALL
)
SELECT month_year, host_neighbourhood_lga, distinct_hosts, {rounded('vs', 'vn', 2)} AS avg_estimated_revenue,
       {rounded('vs', 'distinct_hosts', 2)} AS estimated_revenue_per_host
FROM g"""


MART_HOST_NEIGHBOURHOOD_SQL = _host_mart(False)
MART_HOST_NEIGHBOURHOOD_CORRECTED_SQL = _host_mart(True)

ENRICHED_FACT_SQL = f"""WITH {STAR_CTES}
SELECT listing_id, host_id, scraped_date, price, availability_30, number_of_reviews, {", ".join(SCORES)},
       has_availability, host_name, host_is_superhost, host_neighbourhood, property_id, listing_neighbourhood,
       property_type, room_type, accommodates
FROM enriched"""

HOST_HISTORY_SQL = f"WITH {HISTORY_CTES} SELECT * FROM host_history"
PROPERTY_HISTORY_SQL = f"WITH {HISTORY_CTES} SELECT * FROM property_history"
FACT_LISTINGS_SQL = f"WITH {STAR_CTES} SELECT * FROM fact"
DIM_HOST_SQL = f"WITH {STAR_CTES} SELECT * FROM dim_host"
DIM_PROPERTY_SQL = f"WITH {STAR_CTES} SELECT * FROM dim_property"
SILVER_LISTINGS_SQL = f"WITH {SILVER_CTES} SELECT * FROM silver_listings"
SILVER_HOST_SQL = f"WITH {SILVER_CTES} SELECT * FROM silver_host"
SILVER_PROPERTY_SQL = f"WITH {SILVER_CTES} SELECT * FROM silver_property"
BRONZE_LISTINGS_SQL = f"WITH {RAW_CTE} SELECT md5(CAST(listing_id AS VARCHAR) || '-' || scraped_date) AS id, * EXCLUDE (load_month) FROM raw"
SILVER_LGA_SUBURBS_SQL = f"WITH {LOOKUP_CTES} SELECT * FROM silver_lga_suburbs"
DIM_LGA_SUBURB_SQL = f"WITH {LOOKUP_CTES} SELECT * FROM dim_lga_suburb"

LISTING_REVENUE_SQL = f"""WITH {STAR_CTES}
SELECT listing_id, count(*) AS row_count, count(*) FILTER (WHERE {ACTIVE}) AS active_rows,
       CAST(count(DISTINCT date_trunc('month', scraped_date)) FILTER (WHERE {ACTIVE}) AS INTEGER) AS active_months,
       CAST(sum(CASE WHEN {ACTIVE} THEN {REVENUE} END) AS DOUBLE) AS revenue
FROM fact GROUP BY listing_id"""

HOST_PORTFOLIO_SQL = f"""WITH {STAR_CTES}
SELECT host_id, count(DISTINCT listing_id) AS listings, count(DISTINCT listing_neighbourhood) AS areas,
       CAST(count(DISTINCT date_trunc('month', scraped_date)) FILTER (WHERE {ACTIVE}) AS INTEGER) AS active_months,
       CAST(sum(CASE WHEN {ACTIVE} THEN {REVENUE} END) AS DOUBLE) AS revenue,
       CASE WHEN count(DISTINCT listing_id) = 1 THEN 'single' ELSE 'multi' END AS portfolio
FROM enriched GROUP BY host_id"""

LATE_SCRAPE_ROWS_SQL = """
SELECT listing_id, CAST(strptime(scraped_date, '%Y-%m-%d') AS DATE) AS scraped_date, source_file,
       CAST(datediff('month', date_trunc('month', CAST(strptime(scraped_date, '%Y-%m-%d') AS DATE)),
                     CAST(strptime(replace(source_file, '.csv', ''), '%m_%Y') AS DATE)) AS INTEGER) AS months_late
FROM listing_scrapes
WHERE date_trunc('month', CAST(strptime(scraped_date, '%Y-%m-%d') AS DATE))
      <> CAST(strptime(replace(source_file, '.csv', ''), '%m_%Y') AS DATE)"""

TOP_HOSTS_BY_REVENUE_SQL = f"""WITH {STAR_CTES},
per_host AS (
    SELECT strftime(scraped_date, '%Y-%m') AS month, host_id, sum(CASE WHEN {ACTIVE} THEN {REVENUE} END) AS revenue
    FROM fact GROUP BY ALL HAVING sum(CASE WHEN {ACTIVE} THEN {REVENUE} END) IS NOT NULL
),
ranked AS (SELECT *, rank() OVER (PARTITION BY month ORDER BY revenue DESC) AS revenue_rank FROM per_host)
SELECT month, host_id, CAST(revenue AS DOUBLE) AS revenue, CAST(revenue_rank AS INTEGER) AS revenue_rank
FROM ranked WHERE revenue_rank <= 10"""

SUPERHOST_TRANSITIONS_SQL = f"""WITH {HISTORY_CTES},
steps AS (
    SELECT strftime(valid_from, '%Y-%m') AS month,
           lag(host_is_superhost) OVER (PARTITION BY host_id ORDER BY valid_from) AS before, host_is_superhost AS after
    FROM host_history
)
SELECT month, count(*) FILTER (WHERE before = 'f' AND after = 't') AS gained,
       count(*) FILTER (WHERE before = 't' AND after = 'f') AS lost
FROM steps WHERE (before = 'f' AND after = 't') OR (before = 't' AND after = 'f') GROUP BY month"""

ROOM_TYPE_MIX_BY_AREA_SQL = f"""WITH {STAR_CTES},
g AS (
    SELECT listing_neighbourhood AS area, strftime(scraped_date, '%Y-%m') AS month, count(*) AS row_count,
           count(*) FILTER (WHERE room_type = 'Entire home/apt') AS a, count(*) FILTER (WHERE room_type = 'Private room') AS b,
           count(*) FILTER (WHERE room_type = 'Shared room') AS c, count(*) FILTER (WHERE room_type = 'Hotel room') AS d
    FROM enriched GROUP BY ALL
)
SELECT area, month, row_count, {rounded('100 * a', 'row_count')} AS pct_entire_home,
       {rounded('100 * b', 'row_count')} AS pct_private_room, {rounded('100 * c', 'row_count')} AS pct_shared_room,
       {rounded('100 * d', 'row_count')} AS pct_hotel_room
FROM g"""

SUBURB_AREA_AMBIGUITY_SQL = f"""WITH {LOOKUP_CTES}
SELECT suburb_name, CAST(count(DISTINCT lga_name) AS INTEGER) AS area_count, list_sort(list_distinct(list(lga_name))) AS area_names
FROM silver_lga_suburbs GROUP BY suburb_name HAVING count(DISTINCT lga_name) >= 2"""

LISTING_LIFECYCLE_SQL = f"""WITH {SILVER_CTES},
g AS (
    SELECT listing_id, min(scraped_date) AS first_seen, max(scraped_date) AS last_seen,
           CAST(count(DISTINCT date_trunc('month', scraped_date)) AS INTEGER) AS months_seen,
           max(date_trunc('month', scraped_date)) AS last_month
    FROM silver_listings GROUP BY listing_id
)
SELECT listing_id, first_seen, last_seen, months_seen,
       CAST(datediff('month', date_trunc('month', first_seen), date_trunc('month', last_seen)) + 1 - months_seen AS INTEGER) AS missing_months,
       last_month = (SELECT max(date_trunc('month', scraped_date)) FROM silver_listings) AS still_listed
FROM g"""

HOST_LGA_CONCENTRATION_SQL = f"""WITH {STAR_CTES},
pairs AS (SELECT f.host_id, p.listing_neighbourhood FROM fact f JOIN dim_property p ON f.listing_id = p.listing_id),
hosts AS (SELECT host_id, count(DISTINCT listing_neighbourhood) AS n FROM pairs GROUP BY host_id HAVING count(*) > 1)
SELECT CASE WHEN n = 1 THEN 'SAME LGA' WHEN n > 1 THEN 'DIFFERENT LGA' END AS lga_distribution, count(*) AS num_hosts
FROM hosts GROUP BY 1"""

HOST_LGA_CONCENTRATION_CORRECTED_SQL = f"""WITH {STAR_CTES},
multi AS (SELECT host_id FROM fact GROUP BY host_id HAVING count(DISTINCT listing_id) > 1),
hl AS (SELECT DISTINCT host_id, listing_id FROM fact WHERE host_id IN (SELECT host_id FROM multi)),
areas AS (SELECT hl.host_id, count(DISTINCT p.listing_neighbourhood) AS n FROM hl JOIN dim_property p USING (listing_id) GROUP BY hl.host_id)
SELECT CASE WHEN n = 1 THEN 'SAME LGA' WHEN n > 1 THEN 'DIFFERENT LGA' END AS lga_distribution, count(*) AS num_hosts
FROM multi LEFT JOIN areas USING (host_id) GROUP BY 1"""

DUPLICATE_AND_CONFLICTING_SCRAPES_SQL = """
WITH g AS (
    SELECT listing_id, scraped_date, count(*) AS row_count, count(DISTINCT source_file) AS files
    FROM listing_scrapes GROUP BY ALL HAVING count(*) > 1
),
d AS (
    SELECT listing_id, scraped_date, count(*) AS distinct_rows FROM (
        SELECT DISTINCT * EXCLUDE (source_file, arrived_at) FROM listing_scrapes
    ) GROUP BY ALL
)
SELECT g.listing_id, g.scraped_date, row_count, distinct_rows, files,
       CASE WHEN distinct_rows = 1 THEN 'exact' ELSE 'conflict' END AS kind
FROM g JOIN d USING (listing_id, scraped_date)"""

CENSUS_CTES = """
dim_census AS (
    SELECT right(p.lga_code_2016, 5) AS lga_code_2016,
           p.tot_p_m AS total_persons_male, p.tot_p_f AS total_persons_female, p.tot_p_p AS total_persons_total,
           p.age_0_4_yr_p AS a0, p.age_5_14_yr_p AS a5, p.age_15_19_yr_p AS a15, p.age_20_24_yr_p AS a20,
           p.age_25_34_yr_p AS a25, p.age_35_44_yr_p AS a35, p.age_45_54_yr_p AS a45, p.age_55_64_yr_p AS a55,
           p.age_65_74_yr_p AS a65, p.age_75_84_yr_p AS a75, p.age_85ov_p AS a85,
           p.high_yr_schl_comp_yr_12_eq_p AS y12, p.birthplace_elsewhere_p AS born, p.lang_spoken_home_oth_lang_p AS lang,
           m.median_age_persons, m.median_mortgage_repay_monthly, m.median_tot_hhd_inc_weekly AS median_total_household_income_weekly,
           m.median_rent_weekly, m.average_num_psns_per_bedroom AS average_number_persons_per_bedroom, m.average_household_size
    FROM census_persons p LEFT JOIN census_medians m ON right(p.lga_code_2016, 5) = right(m.lga_code_2016, 5)
)"""


def _share(part: str) -> str:
    return f"CASE WHEN total_persons_total <> 0 THEN {rounded(f'100 * ({part})', 'total_persons_total')} END"


AREA_DEMOGRAPHIC_PROFILE_SQL = f"""WITH {LOOKUP_CTES}, {CENSUS_CTES}
SELECT d.lga_code_2016, c.lga_name, total_persons_total AS total_population,
       {_share('total_persons_female')} AS pct_female, {_share('total_persons_male')} AS pct_male,
       {_share('a0')} AS pct_age_0_4, {_share('a5')} AS pct_age_5_14, {_share('a15')} AS pct_age_15_19,
       {_share('a20')} AS pct_age_20_24, {_share('a25')} AS pct_age_25_34, {_share('a35')} AS pct_age_35_44,
       {_share('a45')} AS pct_age_45_54, {_share('a55')} AS pct_age_55_64, {_share('a65 + a75 + a85')} AS pct_age_65_plus,
       {_share('y12')} AS pct_year_12_completion, {_share('born')} AS pct_born_overseas, {_share('lang')} AS pct_non_english_home
FROM dim_census d LEFT JOIN (SELECT DISTINCT lga_code, lga_name FROM silver_lga_codes) c ON d.lga_code_2016 = c.lga_code"""

REVENUE_EXTREMES_DEMOGRAPHICS_SQL = f"""WITH {STAR_CTES}, {LOOKUP_CTES}, {CENSUS_CTES},
{_kpi_groups("listing_neighbourhood", "TRUE", "max(CASE WHEN host_is_superhost = 1 THEN 1 END)").strip()},
mart AS ({_kpi_select("listing_neighbourhood", False, "(PARTITION BY listing_neighbourhood ORDER BY strftime(m, '%m/%Y'))")}),
areas AS (
    SELECT d.lga_code, m.listing_neighbourhood,
           {rounded('sum(CAST(m.avg_estimated_revenue_per_active_listing AS DECIMAL(38,2)))', 'count(*)', 2)} AS revenue_per_active_listing
    FROM mart m JOIN (SELECT DISTINCT lga_code, lga_name FROM dim_lga_suburb) d ON m.listing_neighbourhood = d.lga_name
    GROUP BY ALL
),
ranked AS (
    SELECT *, rank() OVER (ORDER BY revenue_per_active_listing DESC NULLS FIRST) AS top,
           rank() OVER (ORDER BY revenue_per_active_listing ASC NULLS LAST) AS bottom
    FROM areas
)
SELECT CASE WHEN top <= 3 THEN 'TOP 3' ELSE 'BOTTOM 3' END AS revenue_rank, listing_neighbourhood, revenue_per_active_listing,
       total_persons_total AS total_population, median_age_persons,
       {_share('total_persons_female')} AS pct_female, {_share('total_persons_male')} AS pct_male,
       {_share('a25')} AS pct_age_25_34, {_share('a35')} AS pct_age_35_44, {_share('a65 + a75 + a85')} AS pct_age_65_plus,
       average_household_size, average_number_persons_per_bedroom, median_total_household_income_weekly,
       median_mortgage_repay_monthly, median_rent_weekly,
       {_share('y12')} AS pct_year_12_completion, {_share('born')} AS pct_born_overseas, {_share('lang')} AS pct_non_english_home
FROM ranked r LEFT JOIN dim_census c ON r.lga_code = c.lga_code_2016
WHERE top <= 3 OR bottom <= 3"""

BEST_LISTING_TYPES_SQL = f"""WITH {STAR_CTES},
{_kpi_groups("listing_neighbourhood", "TRUE", "max(CASE WHEN host_is_superhost = 1 THEN 1 END)").strip()},
area_mart AS ({_kpi_select("listing_neighbourhood", False, "(PARTITION BY listing_neighbourhood ORDER BY strftime(m, '%m/%Y'))")}),
totals AS (
    SELECT listing_neighbourhood, sum(CAST(avg_estimated_revenue_per_active_listing AS DECIMAL(38,2))) AS total
    FROM area_mart GROUP BY ALL
),
top_areas AS (SELECT listing_neighbourhood FROM (SELECT *, rank() OVER (ORDER BY total DESC NULLS FIRST) AS r FROM totals) WHERE r <= 5),
type_kpi AS (
    SELECT property_type, room_type, accommodates, listing_neighbourhood, date_trunc('month', scraped_date) AS m,
           sum(30 - availability_30) AS total_stays,
           sum({REVENUE}) FILTER (WHERE {ACTIVE}) AS vs, count({REVENUE}) FILTER (WHERE {ACTIVE}) AS vn
    FROM enriched GROUP BY ALL
),
type_mart AS (SELECT *, {rounded('vs', 'vn', 2)} AS rev FROM type_kpi)
SELECT listing_neighbourhood, property_type, room_type, accommodates, sum(total_stays) AS total_stays,
       CAST(sum(CAST(rev AS DECIMAL(38,2))) AS DOUBLE) AS revenue_per_active_listing
FROM type_mart WHERE listing_neighbourhood IN (SELECT listing_neighbourhood FROM top_areas)
GROUP BY ALL"""

MORTGAGE_COVERAGE_SQL = f"""WITH {STAR_CTES}, {LOOKUP_CTES}, {CENSUS_CTES},
revenue AS (SELECT listing_id, sum(CASE WHEN {ACTIVE} THEN {REVENUE} END) AS revenue FROM fact GROUP BY listing_id),
singles AS (SELECT host_id, min(listing_id) AS listing_id FROM (SELECT DISTINCT host_id, listing_id FROM fact) GROUP BY host_id HAVING count(*) = 1),
hosts AS (
    SELECT s.host_id, s.listing_id, 12 * r.revenue AS annual, a.listing_neighbourhood
    FROM singles s JOIN revenue r USING (listing_id)
    LEFT JOIN (SELECT DISTINCT listing_id, listing_neighbourhood FROM dim_property) a USING (listing_id)
),
mortgage AS (
    SELECT d.lga_code, trim(d.lga_name) AS lga_name, 12 * c.median_mortgage_repay_monthly AS annual_mortgage
    FROM dim_census c JOIN dim_lga_suburb d ON c.lga_code_2016 = d.lga_code
    WHERE c.median_mortgage_repay_monthly IS NOT NULL
),
joined AS (
    SELECT coalesce(m.lga_code, 'UNMAPPED') AS lga_code, coalesce(m.lga_name, 'UNMAPPED') AS lga_name,
           coalesce(h.annual >= m.annual_mortgage, FALSE) AS covered
    FROM hosts h LEFT JOIN mortgage m ON h.listing_neighbourhood = m.lga_name
)
SELECT lga_code, lga_name, count(*) AS total_single_hosts, count(*) FILTER (WHERE covered) AS covered_hosts,
       {rounded('100 * count(*) FILTER (WHERE covered)', 'count(*)')} AS pct_covered
FROM joined GROUP BY ALL"""

MORTGAGE_COVERAGE_CORRECTED_SQL = f"""WITH {STAR_CTES}, {LOOKUP_CTES}, {CENSUS_CTES},
latest AS (SELECT max(date_trunc('month', scraped_date)) AS m FROM fact),
revenue AS (
    SELECT listing_id, sum(CASE WHEN {ACTIVE} AND scraped_date >= (SELECT m FROM latest) - INTERVAL 11 MONTH THEN {REVENUE} END) AS revenue
    FROM fact GROUP BY listing_id
),
singles AS (SELECT host_id, min(listing_id) AS listing_id FROM (SELECT DISTINCT host_id, listing_id FROM fact) GROUP BY host_id HAVING count(*) = 1),
latest_area AS (SELECT listing_id, arg_max_null(listing_neighbourhood, valid_from) AS listing_neighbourhood FROM dim_property GROUP BY listing_id),
hosts AS (SELECT s.host_id, r.revenue, a.listing_neighbourhood FROM singles s JOIN revenue r USING (listing_id) LEFT JOIN latest_area a USING (listing_id)),
areas AS (
    SELECT DISTINCT d.lga_code, trim(d.lga_name) AS lga_name, 12 * c.median_mortgage_repay_monthly AS annual_mortgage
    FROM dim_census c JOIN dim_lga_suburb d ON c.lga_code_2016 = d.lga_code
    WHERE c.median_mortgage_repay_monthly IS NOT NULL
),
joined AS (
    SELECT coalesce(a.lga_code, 'UNMAPPED') AS lga_code, coalesce(a.lga_name, 'UNMAPPED') AS lga_name,
           coalesce(h.revenue >= a.annual_mortgage, FALSE) AS covered
    FROM hosts h LEFT JOIN areas a ON lower(trim(h.listing_neighbourhood)) = lower(trim(a.lga_name))
)
SELECT lga_code, lga_name, count(*) AS total_single_hosts, count(*) FILTER (WHERE covered) AS covered_hosts,
       {rounded('100 * count(*) FILTER (WHERE covered)', 'count(*)')} AS pct_covered
FROM joined GROUP BY ALL"""

HOST_LISTING_AREA_CROSSMAP_SQL = f"""WITH {STAR_CTES}, {LOOKUP_CTES},
lookup AS (SELECT DISTINCT lower(trim(suburb_name)) AS k, lga_name AS host_area FROM silver_lga_suburbs),
joined AS (
    SELECT l.host_area, e.listing_neighbourhood AS listing_area, e.host_id, e.listing_id
    FROM enriched e LEFT JOIN lookup l ON lower(trim(e.host_neighbourhood)) = l.k
)
SELECT host_area, listing_area, count(DISTINCT host_id) AS hosts, count(DISTINCT listing_id) AS listings, count(*) AS row_count,
       CASE WHEN host_area IS NOT NULL AND listing_area IS NOT NULL THEN lower(trim(host_area)) = lower(trim(listing_area)) END AS same_area
FROM joined GROUP BY ALL"""

SUPERHOST_PERFORMANCE_BY_MONTH_SQL = f"""WITH {STAR_CTES}
SELECT strftime(scraped_date, '%Y-%m') AS month, host_is_superhost AS superhost, count(*) AS row_count,
       count(DISTINCT host_id) AS hosts,
       {rounded(f'100 * count(*) FILTER (WHERE {ACTIVE})', 'count(*)')} AS active_rate,
       {rounded(f'sum({REVENUE}) FILTER (WHERE {ACTIVE})', f'count({REVENUE}) FILTER (WHERE {ACTIVE})', 2)} AS avg_revenue_per_active_row,
       {rounded(f'sum(review_scores_rating) FILTER (WHERE {ACTIVE})', f'count(review_scores_rating) FILTER (WHERE {ACTIVE})', 4)} AS avg_rating
FROM enriched GROUP BY ALL"""

HOST_SINCE_COHORTS_SQL = f"""WITH {STAR_CTES}
SELECT CAST(year(host_since) AS INTEGER) AS cohort_year, strftime(scraped_date, '%Y-%m') AS month,
       count(DISTINCT host_id) AS hosts, count(DISTINCT listing_id) FILTER (WHERE {ACTIVE}) AS active_listings,
       CAST(sum({REVENUE}) FILTER (WHERE {ACTIVE}) AS DOUBLE) AS revenue
FROM enriched GROUP BY ALL"""

PRICE_OUTLIERS_BY_AREA_MONTH_SQL = f"""WITH {STAR_CTES},
rows AS (SELECT listing_id, scraped_date, price, listing_neighbourhood, strftime(scraped_date, '%m/%Y') AS month_year FROM enriched WHERE {ACTIVE} AND price IS NOT NULL),
medians AS (SELECT listing_neighbourhood, month_year, quantile_cont(CAST(price AS DOUBLE), 0.5) AS group_median FROM rows GROUP BY ALL)
SELECT DISTINCT r.listing_id, r.scraped_date, r.price, r.listing_neighbourhood, r.month_year, m.group_median,
       {rounded('r.price', 'CAST(m.group_median AS DECIMAL(38,3))', 3)} AS ratio
FROM rows r JOIN medians m ON r.listing_neighbourhood IS NOT DISTINCT FROM m.listing_neighbourhood AND r.month_year = m.month_year
WHERE r.price = 0 OR r.price > 5 * CAST(m.group_median AS DECIMAL(35,3))"""

LANDING_FILE_QUALITY_REPORT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM listing_scrapes GROUP BY ALL),
dc AS (SELECT source_file, count(*) AS distinct_row_count FROM (SELECT DISTINCT * FROM listing_scrapes) GROUP BY source_file)
SELECT source_file, replace(source_file, '.csv', '') AS load_month, count(*) AS row_count, any_value(distinct_row_count) AS distinct_row_count,
       count(*) FILTER (WHERE strftime(CAST(try_strptime(scraped_date, '%Y-%m-%d') AS DATE), '%m_%Y') <> replace(source_file, '.csv', '')) AS late_row_count,
       count(*) FILTER (WHERE price IS NULL OR NOT regexp_full_match({PRICE_TEXT}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS unparsed_price_count,
       count(*) FILTER (WHERE availability_30 IS NULL OR isnan(availability_30)) AS missing_availability_count,
       min(arrived_at) AS first_arrived_at
FROM listing_scrapes JOIN dc USING (source_file) GROUP BY source_file"""

REVIEW_ACTIVITY_BY_AREA_MONTH_SQL = f"""WITH {RAW_CTE},
rows AS (
    SELECT listing_id, CAST(scraped_date AS DATE) AS d, trim(listing_neighbourhood) AS area,
           CAST(CASE WHEN isnan(number_of_reviews) THEN NULL ELSE round_even(number_of_reviews, 0) END AS INTEGER) AS reviews
    FROM raw
),
monthly AS (
    SELECT listing_id, year(d) * 12 + month(d) AS m, max(reviews) AS reviews,
           arg_max_null(area, (d, area IS NOT NULL, coalesce(area, ''))) AS area
    FROM rows GROUP BY ALL
),
steps AS (
    SELECT a.area, a.m, greatest(a.reviews - b.reviews, 0) AS new
    FROM monthly a JOIN monthly b ON a.listing_id = b.listing_id AND b.m = a.m - 1
)
SELECT area, printf('%04d-%02d', (m - 1) // 12, (m - 1) % 12 + 1) AS month, count(*) AS listings, sum(new) AS new_reviews
FROM steps GROUP BY ALL"""

LISTING_STATE_AS_OF_SQL = f"""WITH {HISTORY_CTES}
SELECT listing_id, listing_neighbourhood, property_type, room_type, accommodates, valid_from
FROM property_history
WHERE valid_from <= DATE '2021-01-01' AND (valid_to IS NULL OR DATE '2021-01-01' < valid_to)"""

UNMAPPED_AREAS_REPORT_SQL = f"""WITH {RAW_CTE}, {LOOKUP_CTES},
areas AS (
    SELECT trim(listing_neighbourhood) AS name, count(*) AS row_count, count(DISTINCT listing_id) AS listings, count(DISTINCT host_id) AS hosts
    FROM raw GROUP BY ALL
),
suburbs AS (
    SELECT trim(nullif(host_neighbourhood, 'NaN')) AS name, count(*) AS row_count, count(DISTINCT listing_id) AS listings, count(DISTINCT host_id) AS hosts
    FROM raw GROUP BY ALL
)
SELECT 'listing_neighbourhood' AS kind, name, row_count, listings, hosts,
       CASE WHEN name IS NOT NULL THEN lower(name) IN (SELECT lower(lga_name) FROM silver_lga_codes) END AS matches_ignoring_case
FROM areas WHERE name IS NULL OR name NOT IN (SELECT lga_name FROM silver_lga_codes)
UNION ALL
SELECT 'host_neighbourhood', name, row_count, listings, hosts,
       CASE WHEN name IS NOT NULL THEN lower(name) IN (SELECT lower(suburb_name) FROM silver_lga_suburbs) END
FROM suburbs WHERE name IS NULL OR name NOT IN (SELECT suburb_name FROM silver_lga_suburbs)"""

_CORRECTED_AREA_MART = f"""{_kpi_groups("listing_neighbourhood", ACTIVE, "count(DISTINCT CASE WHEN host_is_superhost = 1 THEN host_id END)").strip()},
mart_all AS ({_kpi_select("listing_neighbourhood", True, "(PARTITION BY listing_neighbourhood ORDER BY m)")}),
mart AS (
    SELECT * FROM mart_all
    WHERE strptime(month_year, '%m/%Y') > (SELECT max(strptime(month_year, '%m/%Y')) FROM mart_all) - INTERVAL 12 MONTH
)"""

_LITERAL_AREA_MART = f"""{_kpi_groups("listing_neighbourhood", "TRUE", "max(CASE WHEN host_is_superhost = 1 THEN 1 END)").strip()},
mart AS ({_kpi_select("listing_neighbourhood", False, "(PARTITION BY listing_neighbourhood ORDER BY strftime(m, '%m/%Y'))")})"""

REVENUE_EXTREMES_DEMOGRAPHICS_CORRECTED_SQL = f"""WITH {STAR_CTES}, {LOOKUP_CTES}, {CENSUS_CTES},
{_CORRECTED_AREA_MART},
areas AS (
    SELECT d.lga_code, m.listing_neighbourhood,
           {rounded('sum(CAST(m.avg_estimated_revenue_per_active_listing AS DECIMAL(38,2)))', 'count(*)', 2)} AS revenue_per_active_listing
    FROM mart m JOIN (SELECT DISTINCT lga_code, lga_name FROM dim_lga_suburb) d
         ON lower(trim(m.listing_neighbourhood)) = lower(trim(d.lga_name))
    GROUP BY ALL
),
ranked AS (
    SELECT *, rank() OVER (ORDER BY revenue_per_active_listing DESC) AS top, rank() OVER (ORDER BY revenue_per_active_listing ASC) AS bottom
    FROM areas WHERE revenue_per_active_listing IS NOT NULL
)
SELECT CASE WHEN top <= 3 THEN 'TOP 3' ELSE 'BOTTOM 3' END AS revenue_rank, listing_neighbourhood, revenue_per_active_listing,
       total_persons_total AS total_population, median_age_persons,
       {_share('total_persons_female')} AS pct_female, {_share('total_persons_male')} AS pct_male,
       {_share('a25')} AS pct_age_25_34, {_share('a35')} AS pct_age_35_44, {_share('a65 + a75 + a85')} AS pct_age_65_plus,
       average_household_size, average_number_persons_per_bedroom, median_total_household_income_weekly,
       median_mortgage_repay_monthly, median_rent_weekly,
       {_share('y12')} AS pct_year_12_completion, {_share('born')} AS pct_born_overseas, {_share('lang')} AS pct_non_english_home
FROM ranked r LEFT JOIN dim_census c ON r.lga_code = c.lga_code_2016
WHERE top <= 3 OR bottom <= 3"""


def _correlation(mart_ctes: str, join: str) -> str:
    return f"""WITH {STAR_CTES}, {LOOKUP_CTES}, {CENSUS_CTES},
{mart_ctes},
points AS (
    SELECT d.lga_code, m.listing_neighbourhood, avg(m.avg_estimated_revenue_per_active_listing) AS y
    FROM mart m JOIN (SELECT DISTINCT lga_code, lga_name FROM dim_lga_suburb) d ON {join}
    GROUP BY ALL
)
SELECT CASE WHEN stddev_pop(c.median_age_persons) FILTER (WHERE y IS NOT NULL AND c.median_age_persons IS NOT NULL) > 0
             AND stddev_pop(y) FILTER (WHERE y IS NOT NULL AND c.median_age_persons IS NOT NULL) > 0
            THEN corr(CAST(c.median_age_persons AS DOUBLE), y) END AS correlation_coefficient
FROM points p JOIN dim_census c ON p.lga_code = c.lga_code_2016"""


AGE_REVENUE_CORRELATION_SQL = _correlation(_LITERAL_AREA_MART, "m.listing_neighbourhood = d.lga_name")
AGE_REVENUE_CORRELATION_CORRECTED_SQL = _correlation(_CORRECTED_AREA_MART, "lower(trim(m.listing_neighbourhood)) = lower(trim(d.lga_name))")

BEST_LISTING_TYPES_CORRECTED_SQL = f"""WITH {STAR_CTES},
{_kpi_groups("listing_neighbourhood", ACTIVE, "count(DISTINCT CASE WHEN host_is_superhost = 1 THEN host_id END)").strip()},
area_mart AS ({_kpi_select("listing_neighbourhood", True, "(PARTITION BY listing_neighbourhood ORDER BY m)")}),
areas AS (
    SELECT listing_neighbourhood,
           {rounded('sum(CAST(avg_estimated_revenue_per_active_listing AS DECIMAL(38,2)))', 'count(avg_estimated_revenue_per_active_listing)', 2)} AS area_revenue
    FROM area_mart WHERE listing_neighbourhood IS NOT NULL GROUP BY ALL
),
ranked AS (SELECT *, rank() OVER (ORDER BY area_revenue DESC) AS area_rank FROM areas WHERE area_revenue IS NOT NULL),
types AS (
    SELECT listing_neighbourhood, property_type, room_type, accommodates, sum(30 - availability_30) FILTER (WHERE {ACTIVE}) AS total_stays
    FROM enriched GROUP BY ALL
),
best AS (SELECT *, rank() OVER (PARTITION BY listing_neighbourhood ORDER BY total_stays DESC NULLS LAST) AS r FROM types)
SELECT CAST(a.area_rank AS INTEGER) AS area_rank, a.listing_neighbourhood, a.area_revenue, b.property_type, b.room_type, b.accommodates, b.total_stays
FROM ranked a JOIN best b USING (listing_neighbourhood)
WHERE a.area_rank <= 15 AND b.r = 1"""

OCCUPANCY_BY_AREA_MONTH_SQL = f"""WITH {STAR_CTES},
g AS (
    SELECT listing_neighbourhood AS area, strftime(scraped_date, '%Y-%m') AS month,
           count(*) FILTER (WHERE {ACTIVE} AND availability_30 IS NOT NULL) AS active_rows,
           sum(30 - availability_30) FILTER (WHERE {ACTIVE} AND availability_30 IS NOT NULL) AS booked_nights
    FROM enriched GROUP BY ALL
)
SELECT area, month, active_rows, booked_nights, {rounded('100 * booked_nights', '30 * active_rows')} AS occupancy_pct FROM g"""

PRICE_BAND_MIX_BY_AREA_SQL = f"""WITH {STAR_CTES},
g AS (
    SELECT listing_neighbourhood AS area, strftime(scraped_date, '%Y-%m') AS month, count(*) AS active_rows, count(price) AS priced_rows,
           count(*) FILTER (WHERE price < 100) AS a, count(*) FILTER (WHERE price >= 100 AND price < 250) AS b,
           count(*) FILTER (WHERE price >= 250 AND price < 500) AS c, count(*) FILTER (WHERE price >= 500) AS d
    FROM enriched WHERE {ACTIVE} GROUP BY ALL
)
SELECT area, month, active_rows, priced_rows, {rounded('100 * a', 'priced_rows')} AS pct_under_100, {rounded('100 * b', 'priced_rows')} AS pct_100_to_250,
       {rounded('100 * c', 'priced_rows')} AS pct_250_to_500, {rounded('100 * d', 'priced_rows')} AS pct_500_and_over FROM g"""

HOST_TENURE_REVENUE_SQL = f"""WITH {STAR_CTES},
g AS (
    SELECT CASE WHEN host_since <= scraped_date THEN CAST(date_sub('year', host_since, scraped_date) AS INTEGER) END AS tenure_years,
           count(DISTINCT host_id) AS hosts, count(*) AS active_rows, sum({REVENUE}) AS revenue, count({REVENUE}) AS n
    FROM enriched WHERE {ACTIVE} GROUP BY ALL
)
SELECT tenure_years, hosts, active_rows, {rounded('revenue', 'n', 2)} AS revenue_per_active_listing FROM g"""


LIKE_FOR_LIKE_PRICE_INDEX_SQL = f"""WITH {SILVER_CTES},
months AS (
    SELECT listing_id, date_trunc('month', scraped_date) AS m, scraped_date, price,
           row_number() OVER (PARTITION BY listing_id, date_trunc('month', scraped_date) ORDER BY scraped_date DESC, price DESC) AS rn
    FROM silver_listings WHERE price IS NOT NULL
),
prices AS (SELECT listing_id, m, CAST(price AS DOUBLE) AS price FROM months WHERE rn = 1),
placed AS (
    SELECT listing_id, date_trunc('month', scraped_date) AS m, listing_neighbourhood AS area,
           row_number() OVER (PARTITION BY listing_id, date_trunc('month', scraped_date)
                              ORDER BY scraped_date DESC, listing_neighbourhood DESC NULLS LAST) AS rn
    FROM silver_property
),
pairs AS (
    SELECT a.area, p.m, CASE WHEN p.price > 0 AND q.price > 0 THEN ln(p.price / q.price) END AS ratio
    FROM prices p JOIN placed a ON a.rn = 1 AND a.listing_id = p.listing_id AND a.m = p.m
    LEFT JOIN prices q ON q.listing_id = p.listing_id AND q.m = p.m - INTERVAL 1 MONTH
),
grid AS (
    SELECT area, first_month, unnest(generate_series(first_month, (SELECT max(m) FROM placed), INTERVAL 1 MONTH)) AS m
    FROM (SELECT area, CAST(min(m) AS TIMESTAMP) AS first_month FROM pairs GROUP BY area)
),
links AS (
    SELECT g.area, g.m, g.first_month, count(ratio) AS matched_listings, coalesce(avg(ratio), 0) AS log_link
    FROM grid g LEFT JOIN pairs p ON p.area IS NOT DISTINCT FROM g.area AND p.m = g.m GROUP BY ALL
)
SELECT area, strftime(m, '%Y-%m') AS month, matched_listings, exp(log_link) AS link,
       100 * exp(sum(CASE WHEN m > first_month THEN log_link ELSE 0 END) OVER (PARTITION BY area ORDER BY m)) AS price_index
FROM links"""

# Every publication is computed on its own: all rows loaded by then, with the
# listing versions accepted by then.
PUBLISHED_KPI_RESTATEMENTS_SQL = f"""WITH {RAW_CTE},
loads AS (
    SELECT *, CAST(strptime(scraped_date, '%Y-%m-%d') AS DATE) AS day, strptime(load_month, '%m_%Y') AS loaded,
           has_availability = 't' AS active,
           CAST(CASE WHEN isnan(availability_30) THEN NULL ELSE round_even(availability_30, 0) END AS INTEGER) AS free
    FROM raw
),
candidates AS (
    SELECT listing_id, day, loaded, trim(listing_neighbourhood) AS area, row_number() OVER (PARTITION BY listing_id, day, loaded
        ORDER BY trim(listing_neighbourhood) DESC NULLS LAST) AS rn
    FROM loads
),
versions AS (
    SELECT * FROM candidates c WHERE rn = 1
    AND NOT EXISTS (SELECT 1 FROM candidates e WHERE e.listing_id = c.listing_id AND e.loaded < c.loaded AND e.day >= c.day)
),
placed AS (
    SELECT l.*, (SELECT max_by(struct_pack(a := v.area), v.day) FROM versions v WHERE v.listing_id = l.listing_id AND v.day <= l.day).a AS area
    FROM loads l
),
marts AS (
    SELECT p.loaded AS published, area, strftime(day, '%m/%Y') AS month_year,
           {rounded("100 * count(*) FILTER (active)", "count(*)")} AS rate,
           CAST(sum(30 - free) FILTER (active) AS BIGINT) AS stays,
           {rounded("sum((30 - free) * price) FILTER (active)", "count((30 - free) * price) FILTER (active)", scale=2)} AS revenue
    FROM (SELECT DISTINCT loaded FROM loads) p JOIN placed l ON l.loaded <= p.loaded GROUP BY ALL
),
ends AS (
    SELECT area, month_year, min(published) AS published, arg_min(struct_pack(rate, stays, revenue), published) AS f,
           arg_max(struct_pack(rate, stays, revenue), published) AS l
    FROM marts GROUP BY ALL
)
SELECT area AS listing_neighbourhood, month_year, strftime(published, '%m_%Y') AS first_load_month,
       f.rate AS first_active_listing_rate, l.rate AS final_active_listing_rate, f.stays AS first_total_stays,
       l.stays AS final_total_stays, f.revenue AS first_revenue, l.revenue AS final_revenue
FROM ends WHERE f.rate IS DISTINCT FROM l.rate OR f.stays IS DISTINCT FROM l.stays OR f.revenue IS DISTINCT FROM l.revenue"""

SHORT_STAY_VERSUS_RENT_SQL = f"""WITH {STAR_CTES}, {LOOKUP_CTES}, {CENSUS_CTES},
homes AS (
    SELECT * FROM enriched WHERE {ACTIVE} AND room_type = 'Entire home/apt'
    AND date_trunc('month', scraped_date) > (SELECT date_trunc('month', max(scraped_date)) FROM enriched) - INTERVAL 12 MONTH
)
SELECT c.lga_code, c.lga_name, count(DISTINCT listing_id) AS homes,
       {rounded("1000 * count(DISTINCT listing_id)", "any_value(total_persons_total)")} AS homes_per_1000,
       {rounded(f"sum({REVENUE})", f"count({REVENUE})", scale=2)} AS monthly_revenue,
       {rounded("52 * any_value(median_rent_weekly)", "12")} AS monthly_rent,
       {rounded(f"12 * sum({REVENUE})", f"52 * any_value(median_rent_weekly) * count({REVENUE})", scale=2)} AS revenue_to_rent
FROM homes h JOIN (SELECT DISTINCT lga_code, lga_name FROM silver_lga_codes) c ON lower(trim(c.lga_name)) = lower(trim(h.listing_neighbourhood))
LEFT JOIN dim_census d ON d.lga_code_2016 = c.lga_code
GROUP BY c.lga_code, c.lga_name"""


def _key_check(model: str, keys: str) -> str:
    broken = " OR ".join(f"{k} IS NULL" for k in keys.split(", "))
    return (
        f"SELECT '{model}' AS model, 'key' AS rule, '{keys}' AS column_name, NULL AS target, count(*) AS row_count, "
        f"count_if(broken) AS failed_rows FROM (SELECT {broken} OR count(*) OVER (PARTITION BY {keys}) > 1 AS broken FROM {model})"
    )


def _reference_check(model: str, column: str, target: str, target_column: str) -> str:
    held = f"SELECT {target_column} FROM {target} WHERE {target_column} IS NOT NULL"
    return (
        f"SELECT '{model}', 'reference', '{column}', '{target}', count(*), count_if({column} IS NOT NULL AND {column} NOT IN ({held})) FROM {model}"
    )


CHECK_WAREHOUSE_MODELS_SQL = f"WITH {STAR_CTES}, fact_listings AS (SELECT * FROM fact), {LOOKUP_CTES}, {CENSUS_CTES} " + " UNION ALL ".join(
    [
        _key_check("fact_listings", "listing_id, scraped_date"),
        _key_check("dim_host", "host_id, valid_from"),
        _key_check("dim_property", "property_id"),
        _key_check("silver_lga_codes", "lga_code"),
        _key_check("dim_lga_suburb", "suburb_id"),
        _key_check("dim_census", "lga_code_2016"),
        _reference_check("fact_listings", "host_id", "dim_host", "host_id"),
        _reference_check("fact_listings", "listing_id", "dim_property", "listing_id"),
        _reference_check("dim_property", "listing_neighbourhood", "silver_lga_codes", "lga_name"),
        _reference_check("dim_host", "host_neighbourhood", "silver_lga_suburbs", "suburb_name"),
        _reference_check("dim_lga_suburb", "lga_code", "dim_census", "lga_code_2016"),
    ]
)


HOMES_OVER_NIGHT_CAP_SQL = f"""WITH {STAR_CTES},
nights AS (
    SELECT listing_id, date_trunc('month', scraped_date) AS m, max(30 - availability_30) AS nights FROM enriched
    WHERE {ACTIVE} AND date_trunc('month', scraped_date) > (SELECT date_trunc('month', max(scraped_date)) FROM enriched) - INTERVAL 12 MONTH
    GROUP BY ALL
),
homes AS (
    SELECT (SELECT max_by(struct_pack(area := listing_neighbourhood, room := room_type), valid_from) FROM property_history p WHERE p.listing_id = n.listing_id) AS latest,
           coalesce(sum(nights), 0) AS nights
    FROM nights n GROUP BY listing_id
)
SELECT latest.area AS area, count(*) AS homes, count_if(nights > 180) AS homes_over_cap, {rounded("100 * count_if(nights > 180)", "count(*)")} AS pct_over_cap,
       CAST(coalesce(sum(nights - 180) FILTER (nights > 180), 0) AS BIGINT) AS nights_over_cap
FROM homes WHERE latest.room = 'Entire home/apt' GROUP BY 1"""


def _drift(column: str, is_text: bool) -> str:
    """Drift of one column: each row is looked up among the first months of all values and shapes."""
    value = f"CASE WHEN NOT isnan(CAST({column} AS DOUBLE)) THEN {column} END"
    if is_text:
        value = f"CASE WHEN trim({column}, ' ') NOT IN ('', 'NaN') THEN {column} END"
    shape = r"regexp_replace(regexp_replace(v, '[0-9]+', '9', 'g'), '\p{L}+', 'a', 'g')" if is_text else "NULL"
    return f"""SELECT strftime(m, '%m_%Y') AS load_month, '{column}' AS column_name, count(*) AS row_count, count(*) - count(v) AS missing_rows,
       count(DISTINCT v) AS distinct_values, CASE WHEN m > any_value(start) THEN count_if(v IS NOT NULL AND m = first_value) END AS new_value_rows,
       CASE WHEN m > any_value(start) AND {is_text} THEN count_if(v IS NOT NULL AND m = first_shape) END AS new_shape_rows
FROM (SELECT m, v, min(m) OVER () AS start, min(m) OVER (PARTITION BY v) AS first_value, min(m) OVER (PARTITION BY {shape}) AS first_shape
      FROM (SELECT strptime(source_file, '%m_%Y.csv') AS m, {value} AS v FROM listing_scrapes)) GROUP BY m"""


_NUMBER_COLUMNS = ["listing_id", "scrape_id", "host_id", "accommodates", "availability_30", "number_of_reviews", *SCORES]
_TEXT_COLUMNS = ["scraped_date", "host_name", "host_since", "host_is_superhost", "host_neighbourhood", "listing_neighbourhood", "property_type", "room_type", "price", "has_availability"]

EXTRACT_COLUMN_DRIFT_SQL = " UNION ALL ".join([_drift(c, False) for c in _NUMBER_COLUMNS] + [_drift(c, True) for c in _TEXT_COLUMNS])
