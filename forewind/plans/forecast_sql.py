"""The forecast-driver computation written as one DuckDB SQL statement.

It states what the Spark plan returns, in a deliberately different way: day
counts list the dates of each interval, the running product of the curve is
a sum of logarithms, the lag is a self-join on row numbers, and factors are
looked up row by row. Tests run it over the raw tables (registered as views
under their own names) and compare it with the Spark queries.

``forecast_sql(select, scope)`` returns the CTE chain followed by ``select``, which
may start with a comma and more CTEs;
the constants below select the result of each step.
"""

from __future__ import annotations

LIVE_RATE = 1.01
BACKTEST_RATE = 1.05222


def _pad(c: str) -> str:
    return f"CASE WHEN length({c}) < 5 THEN lpad({c}, 5, '0') ELSE {c} END"


def _date(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}[-/][0-9]{{1,2}}[-/][0-9]{{1,2}}') "
            f"THEN try_strptime(replace({c}, '/', '-'), '%Y-%m-%d')::DATE "
            f"WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN try_strptime({c}, '%Y%m%d')::DATE END)")


def _leap(y: str) -> str:
    return f"(({y}) % 4 = 0 AND ({y}) % 100 <> 0 OR ({y}) % 400 = 0)"


def _mb(a: str, b: str) -> str:
    return f"(12 * (year({b}) - year({a})) + month({b}) - month({a}))"


def _non_sundays(a: str, b: str) -> str:
    return (f"len(list_filter(generate_series(({a})::TIMESTAMP, ({b})::TIMESTAMP, INTERVAL 1 DAY), "
            f"lambda x: dayofweek(x) <> 0))")


def _key_match(cal: str, m: str) -> str:
    return (f"{cal}.jan1_day = dayname(make_date(year({m}), 1, 1)) AND {cal}.month_num = month({m}) "
            f"AND {cal}.leap_year = {_leap(f'year({m})')}")


def conformed_ctes() -> str:
    """Conformed inputs: padded keys, parsed dates, fixed horizon, repeats once."""
    return f"""
c_locations AS (
  SELECT DISTINCT {_pad('loc_num')} AS loc_num, {_date('date_forecast')} AS date_forecast,
         120 AS months_predict, {_date('open_date')} AS open_date,
         coalesce({_date('close_date')}, DATE '2200-01-01') AS close_date,
         location_type_code, price_group
  FROM locations),
c_sales AS (
  SELECT DISTINCT * FROM (
    SELECT {_pad('loc_num')} AS loc_num, {_date('month')} AS month, {_date('open_date')} AS open_date,
           days, inflation_factor_ending FROM sales_monthly) WHERE month IS NOT NULL),
c_projects AS (
  SELECT DISTINCT * FROM (
    SELECT {_pad('loc_num')} AS loc_num, {_date('shutdown')} AS shutdown, {_date('reopen')} AS reopen
    FROM projects) WHERE shutdown IS NOT NULL AND reopen IS NOT NULL),
c_canni AS (
  SELECT DISTINCT * FROM (SELECT {_pad('loc_num')} AS loc_num, {_date('month')} AS month, gocf
                          FROM cannibalization) WHERE month IS NOT NULL),
c_reinv AS (
  SELECT DISTINCT * FROM (SELECT {_pad('loc_num')} AS loc_num, {_date('month')} AS month, factor
                          FROM reinvestment_factors) WHERE month IS NOT NULL),
c_prices AS (SELECT DISTINCT price_group, inc FROM price_changes)"""


# The common year whose rows stand in for a leap year starting on Wednesday.
WEDNESDAY_LEAP = """
  SELECT 'Wednesday' AS jan1_day, month_num, true AS leap_year, year_ref,
         CASE WHEN month_num = 2 THEN days_max + 1 ELSE days_max END AS days_max
  FROM cal0 WHERE NOT leap_year AND ((month_num <= 2 AND jan1_day = 'Wednesday')
                                     OR (month_num > 2 AND jan1_day = 'Thursday'))"""
# The same for leap years starting on any weekday; 2000 to 2027 hold one of each.
EVERY_LEAP = """
  SELECT dayname(y) AS jan1_day, month_num, true AS leap_year, year_ref,
         days_max + CASE WHEN month_num = 2 AND dayofweek(y + INTERVAL 59 DAY) <> 0 THEN 1 ELSE 0 END AS days_max
  FROM cal0 JOIN (SELECT make_date(unnest(range(2000, 2028, 4)), 1, 1) AS y)
    ON jan1_day = dayname(CASE WHEN month_num <= 2 THEN y ELSE y + INTERVAL 1 DAY END)
  WHERE NOT leap_year"""


def calendar_ctes(history: str = "c_sales", today: str = "2027-01-18", leap_copies: str = WEDNESDAY_LEAP) -> str:
    return f"""
reported AS (SELECT * FROM {history}
             WHERE month + INTERVAL 1 MONTH + INTERVAL 15 DAY <= DATE '{today}'),
keyed AS (SELECT *, dayname(make_date(year(month), 1, 1)) AS jan1_day, month(month) AS month_num,
                 {_leap('year(month)')} AS leap_year FROM reported),
refs AS (SELECT jan1_day, month_num, leap_year, max(month) AS year_ref FROM keyed GROUP BY ALL),
analog_rows AS (SELECT k.loc_num, r.year_ref, r.jan1_day, r.month_num, r.leap_year, k.days
                FROM refs r JOIN keyed k ON k.month = r.year_ref),
cal0 AS (SELECT jan1_day, month_num, leap_year, year_ref, trunc(median(days))::INT AS days_max
         FROM analog_rows GROUP BY ALL),
leap_copies AS ({leap_copies}),
cal AS (SELECT * FROM cal0 UNION ALL
        SELECT * FROM leap_copies d WHERE NOT EXISTS (
          SELECT 1 FROM cal0 c WHERE c.jan1_day = d.jan1_day AND c.month_num = d.month_num
                                 AND c.leap_year = d.leap_year))"""


def selling_day_ctes(history: str = "c_sales", locations: str = "c_locations") -> str:
    return f"""
lv AS (
  SELECT *,
    CASE WHEN day(date_forecast) < 16 THEN -1 ELSE 0 END AS month_start,
    (date_trunc('month', date_forecast - INTERVAL 15 DAY) - INTERVAL 1 MONTH)::DATE AS reported_month,
    coalesce(date_trunc('month', open_date)::DATE, DATE '1900-01-01') AS month_open,
    CASE WHEN close_date < date_forecast + INTERVAL 12 MONTH THEN date_trunc('month', close_date)::DATE
         ELSE DATE '2200-01-01' END AS month_close,
    CASE WHEN open_date IS NOT NULL THEN
      {_non_sundays("date_trunc('month', open_date)", 'open_date')} END AS days_before_open,
    {_non_sundays('close_date', 'last_day(close_date)')} AS days_after_close
  FROM {locations}),
horizon AS (
  SELECT *, (date_trunc('month', date_forecast) + to_months(k::INT))::DATE AS month
  FROM (SELECT *, unnest(range(month_start, months_predict)) AS k FROM lv)),
operating AS (SELECT * FROM horizon WHERE month BETWEEN month_open AND month_close),
with_cal AS (SELECT o.*, c.days_max AS days_max_cal FROM operating o JOIN cal c ON {_key_match('c', 'o.month')}),
hist_ranked AS (
  SELECT loc_num, month, days,
         row_number() OVER (PARTITION BY loc_num ORDER BY month DESC, days DESC NULLS LAST,
                            inflation_factor_ending DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY loc_num) AS n
  FROM {history} WHERE loc_num IN (SELECT loc_num FROM {locations})),
trailing_days AS (
  SELECT loc_num, month_num, days FROM (
    SELECT loc_num, month(month) AS month_num, days,
           row_number() OVER (PARTITION BY loc_num, month(month) ORDER BY rn) AS r2
    FROM hist_ranked WHERE rn <= 12 AND n >= 12) WHERE r2 = 1),
capped AS (
  SELECT w.*, CASE WHEN w.location_type_code = 'OCL' AND t.days IS NOT NULL AND w.days_max_cal IS NOT NULL
                   THEN least(w.days_max_cal, t.days) ELSE w.days_max_cal END AS days_max
  FROM with_cal w LEFT JOIN trailing_days t ON t.loc_num = w.loc_num AND t.month_num = month(w.month)),
project_months AS (
  SELECT p.*, unnest(generate_series(date_trunc('month', shutdown)::TIMESTAMP,
                                     date_trunc('month', reopen)::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS month
  FROM c_projects p WHERE reopen >= shutdown),
project_losses AS (
  SELECT pm.loc_num, pm.shutdown, pm.reopen, pm.month,
    (CASE WHEN pm.month = date_trunc('month', pm.shutdown)
          THEN {_non_sundays('pm.shutdown', 'least(last_day(pm.month), pm.reopen)')}
          WHEN pm.month = date_trunc('month', pm.reopen) THEN {_non_sundays('pm.month', 'pm.reopen')}
          ELSE c.days_max END)::INT AS days_lost
  FROM project_months pm JOIN cal c ON {_key_match('c', 'pm.month')}),
lost AS (SELECT loc_num, month, max(days_lost) AS days_lost FROM project_losses GROUP BY ALL),
selling AS (
  SELECT c.*, l.days_lost,
    CASE WHEN c.days_max IS NOT NULL THEN greatest(0,
      c.days_max - coalesce(l.days_lost, 0)
      - CASE WHEN c.month = c.month_open THEN coalesce(c.days_before_open, 0) - 1 ELSE 0 END
      - CASE WHEN c.month = c.month_close THEN coalesce(c.days_after_close, 0) ELSE 0 END) END AS days,
    {_mb('c.month_open', 'c.month')} AS age
  FROM capped c LEFT JOIN lost l ON l.loc_num = c.loc_num AND l.month = c.month)"""


def inflation_ctes(rate: float, history: str = "c_sales") -> str:
    return f"""
with_base AS (
  SELECT s.*, b.f AS base_inflation FROM selling s LEFT JOIN (
    SELECT loc_num, month, max(inflation_factor_ending) AS f FROM {history} GROUP BY ALL) b
  ON b.loc_num = s.loc_num AND b.month = s.reported_month),
imputed AS (SELECT *, coalesce(base_inflation, avg(base_inflation) OVER (
                  PARTITION BY reported_month, location_type_code)) AS inflation_imputed
            FROM with_base),
vintage_months AS (SELECT DISTINCT month, date_forecast FROM selling),
rates AS (
  SELECT month, date_forecast, {_mb('date_forecast', 'month')} + 1 AS months_out,
    least(greatest(b + (1.025 - b) * ({_mb("DATE '2026-01-01'", 'month')} + 1) / 12.0, b), 1.025) AS annual_rate
  FROM (SELECT *, CASE WHEN month < DATE '2025-05-01' THEN 1.0 ELSE {rate} END AS b FROM vintage_months)),
monthly AS (SELECT *, CASE WHEN months_out = 0 THEN 1.0 ELSE pow(annual_rate, 1.0 / 12) END AS monthly_rate
            FROM rates),
curve AS (SELECT month, date_forecast, exp(sum(ln(monthly_rate)) OVER (
             PARTITION BY date_forecast ORDER BY month ROWS UNBOUNDED PRECEDING)) AS incremental_time_inflation
          FROM monthly),
shifts AS (SELECT date_forecast, min(month) AS first_month,
                  greatest(0, {_mb('min(month)', "DATE '2024-12-01'")}) AS shift
           FROM selling GROUP BY date_forecast),
numbered AS (
  SELECT i.*, c.incremental_time_inflation, s.shift,
         row_number() OVER (PARTITION BY i.loc_num, i.date_forecast ORDER BY i.month) AS rn
  FROM imputed i JOIN curve c ON c.month = i.month AND c.date_forecast = i.date_forecast
  JOIN shifts s ON s.date_forecast = i.date_forecast),
lagged AS (
  SELECT a.*, a.inflation_imputed * coalesce(b.incremental_time_inflation, 1.0) AS inflation_lagged
  FROM numbered a LEFT JOIN numbered b
    ON b.loc_num = a.loc_num AND b.date_forecast = a.date_forecast AND b.rn = a.rn - a.shift),
priced AS (
  SELECT l.*, CASE WHEN l.date_forecast >= DATE '2024-04-02' AND l.date_forecast < DATE '2024-08-16'
    THEN p.inc * CASE WHEN l.month > DATE '2024-07-01' THEN 1.0
                      WHEN l.month = DATE '2024-07-01' THEN
                        {_non_sundays("DATE '2024-07-01'", "DATE '2024-07-31'")} * 1.0
                        / {_non_sundays("DATE '2024-07-01'", "DATE '2024-07-31'")}
                      ELSE 0.0 END END AS inc_applied
  FROM lagged l LEFT JOIN c_prices p ON p.price_group = l.price_group),
inflated AS (SELECT *, inflation_lagged * coalesce(1 + inc_applied, 1.0) AS inflation_factor FROM priced)"""


def factor_ctes(backtest: bool) -> str:
    def frozen(col: str) -> str:
        if not backtest:
            return col
        masked = f"CASE WHEN month < date_forecast + INTERVAL 12 MONTH THEN {col} END"
        return (f"last_value({masked} IGNORE NULLS) OVER (PARTITION BY loc_num, date_forecast "
                f"ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")
    return f"""
factored AS (
  SELECT i.*,
    coalesce((SELECT max(c.gocf) FROM c_canni c WHERE c.loc_num = i.loc_num AND c.month = i.month), 0.0) AS gocf0,
    coalesce((SELECT max(r.factor) FROM c_reinv r WHERE r.loc_num = i.loc_num AND r.month = i.month), 0.0) AS factor0
  FROM inflated i),
frozen AS (SELECT *, {frozen('gocf0')} AS gocf, {frozen('factor0')} AS reinvestment_factor FROM factored),
forecast AS (
  SELECT loc_num, month, date_forecast, days::INT AS days, inflation_factor, age::INT AS age,
         location_type_code AS concept_code, location_type_code, gocf, reinvestment_factor,
         round_even(age / 12.0, 1)::DOUBLE AS age_years,
         CASE WHEN round_even(age / 12.0, 1) >= 0 AND round_even(age / 12.0, 1) < 1 THEN '<1'
              WHEN round_even(age / 12.0, 1) >= 1 AND round_even(age / 12.0, 1) < 5 THEN '1-5'
              WHEN round_even(age / 12.0, 1) >= 5 AND round_even(age / 12.0, 1) < 10 THEN '5-10'
              WHEN round_even(age / 12.0, 1) >= 10 AND round_even(age / 12.0, 1) < 15 THEN '10-15'
              WHEN round_even(age / 12.0, 1) >= 15 AND round_even(age / 12.0, 1) < 20 THEN '15-20'
              WHEN round_even(age / 12.0, 1) >= 20 AND round_even(age / 12.0, 1) < 30 THEN '20-30'
              WHEN round_even(age / 12.0, 1) >= 30 AND round_even(age / 12.0, 1) < 50 THEN '30-50'
              WHEN round_even(age / 12.0, 1) >= 50 AND round_even(age / 12.0, 1) < 100 THEN '50+'
         END AS age_group
  FROM frozen)"""


def forecast_sql(select: str, scope: str = "forecast", history: str = "c_sales",
                 extra_ctes: str = "") -> str:
    backtest = scope != "forecast"
    rate = BACKTEST_RATE if backtest else LIVE_RATE
    ctes = ",".join([conformed_ctes() + extra_ctes, calendar_ctes(history),
                     selling_day_ctes(history), inflation_ctes(rate, history), factor_ctes(backtest)])
    return f"WITH {ctes}{select}" if select.startswith(",") else f"WITH {ctes}\n{select}"


FORECAST_LIVE_SQL = forecast_sql("SELECT * FROM forecast")
FORECAST_BACKTEST_SQL = forecast_sql("SELECT * FROM forecast", scope="backtest")
FORECAST_SELLING_DAYS_SQL = forecast_sql(
    "SELECT loc_num, date_forecast, month, days::INT AS days, age::INT AS age, location_type_code "
    "FROM selling")
DAY_CALENDAR_SQL = forecast_sql("SELECT * FROM cal")
PROJECT_DAYS_LOST_SQL = forecast_sql("SELECT * FROM lost")
INFLATION_CURVE_SQL = forecast_sql("SELECT * FROM curve")
PRICE_SHIFT_SQL = forecast_sql("SELECT * FROM shifts")


def _restatement_ctes(until: str = "9999-12-31") -> str:
    return f"""
c_restated AS (
  SELECT DISTINCT * FROM (
    SELECT {_pad('loc_num')} AS loc_num, {_date('month')} AS month, days, inflation_factor_ending,
           restated_at FROM sales_restatements) WHERE month IS NOT NULL AND restated_at::DATE <= DATE '{until}'),
restated_winner AS (
  SELECT loc_num, month, days, inflation_factor_ending, restated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY loc_num, month
                                 ORDER BY restated_at DESC, days DESC NULLS LAST,
                                          inflation_factor_ending DESC NULLS LAST) AS r
    FROM c_restated) WHERE r = 1),
merged_history AS (
  SELECT h.* FROM c_sales h WHERE NOT EXISTS (
    SELECT 1 FROM restated_winner w WHERE w.loc_num = h.loc_num AND w.month = h.month)
  UNION ALL
  SELECT w.loc_num, w.month,
         (SELECT CASE WHEN count(*) = count(h.open_date) AND min(h.open_date) = max(h.open_date)
                      THEN min(h.open_date) END
          FROM c_sales h WHERE h.loc_num = w.loc_num AND h.month = w.month) AS open_date,
         w.days, w.inflation_factor_ending
  FROM restated_winner w)"""


def _key(c: str = "month") -> str:
    return (f"dayname(make_date(year({c}), 1, 1)) AS jan1_day, month({c}) AS month_num, "
            f"{_leap(f'year({c})')} AS leap_year")


KEY_COLS = "loc_num, date_forecast, month"
_BACKTEST = "backtest"
_LOC_COLS = "loc_num, date_forecast, months_predict, open_date, close_date, location_type_code, price_group"

# Each statement below selects one step of the computation, over the raw tables.
FILTER_REPORTED_MONTHS_SQL = forecast_sql(
    "SELECT loc_num, month, open_date, days, inflation_factor_ending FROM reported")
LATEST_ANALOG_ROWS_SQL = forecast_sql("SELECT * FROM analog_rows")
MEDIAN_ANALOG_DAYS_SQL = forecast_sql("SELECT * FROM cal0")
RELABEL_LEAP_DONORS_SQL = forecast_sql("""
SELECT CASE WHEN d THEN 'Wednesday' ELSE jan1_day END AS jan1_day, month_num,
       CASE WHEN d THEN true ELSE leap_year END AS leap_year, year_ref,
       CASE WHEN d AND month_num = 2 THEN days_max + 1 ELSE days_max END AS days_max
FROM (SELECT *, NOT leap_year AND ((month_num <= 2 AND jan1_day = 'Wednesday')
                                   OR (month_num > 2 AND jan1_day = 'Thursday')) AS d FROM cal0)""")
ADD_YEAR_INFO_SQL = forecast_sql(
    f"SELECT loc_num, month, year(month)::INT AS year_num, {_leap('year(month)')} AS leap_year, "
    f"dayname(make_date(year(month), 1, 1)) AS jan1_day FROM c_sales")
ADD_MONTH_INFO_SQL = forecast_sql(
    "SELECT loc_num, month, month(month)::INT AS month_num, day(last_day(month))::INT AS days_in_month "
    "FROM c_sales")
ENRICH_MONTHLY_SALES_SQL = forecast_sql(f"""
SELECT loc_num, month, open_date, days, inflation_factor_ending, month_num,
       CASE WHEN d AND month_num = 2 THEN days_in_month + 1 ELSE days_in_month END AS days_in_month,
       year_num, CASE WHEN d THEN true ELSE leap_year END AS leap_year,
       CASE WHEN d THEN 'Wednesday' ELSE jan1_day END AS jan1_day
FROM (SELECT *, NOT leap_year AND ((month_num <= 2 AND jan1_day = 'Wednesday')
                                   OR (month_num > 2 AND jan1_day = 'Thursday')) AS d
      FROM (SELECT *, month(month)::INT AS month_num, day(last_day(month))::INT AS days_in_month,
                   year(month)::INT AS year_num, {_leap('year(month)')} AS leap_year,
                   dayname(make_date(year(month), 1, 1)) AS jan1_day FROM c_sales))""")
ADD_REPORTING_CUTOFF_SQL = forecast_sql(
    "SELECT loc_num, date_forecast, month_start, reported_month FROM lv")
ADD_OPERATING_WINDOW_SQL = forecast_sql(
    "SELECT loc_num, date_forecast, month_open, month_close FROM lv")
ADD_OPEN_CLOSE_SALES_DAYS_SQL = forecast_sql(
    "SELECT loc_num, date_forecast, days_before_open::INT AS days_before_open, "
    "days_after_close::INT AS days_after_close FROM lv")
ADD_OPEN_CLOSE_CALENDAR_DAYS_SQL = forecast_sql(
    "SELECT loc_num, date_forecast, (open_date - month_open)::INT AS days_before_open, "
    "(last_day(month_close) - close_date)::INT AS days_after_close FROM lv")
FLAG_PRICE_CHANGE_WINDOW_SQL = forecast_sql(
    "SELECT loc_num, date_forecast, date_forecast >= DATE '2024-04-02' "
    "AND date_forecast < DATE '2024-08-16' AS in_price_window FROM c_locations")
ENRICH_LOCATIONS_SQL = forecast_sql(
    f"SELECT {_LOC_COLS}, month_start, reported_month, month_open, month_close, "
    "(months_predict - month_start)::INT AS horizon_months, "
    "(open_date - month_open)::INT AS days_before_open, "
    "(last_day(month_close) - close_date)::INT AS days_after_close FROM lv")
EXPAND_HORIZON_SQL = forecast_sql(
    "SELECT loc_num, date_forecast, month, location_type_code AS concept_code, location_type_code, "
    "price_group FROM horizon")
FILTER_OPERATING_MONTHS_SQL = forecast_sql(
    "SELECT loc_num, date_forecast, month, month_open, month_close FROM operating")
MISSING_CALENDAR_KEYS_SQL = forecast_sql(f"""
SELECT month, jan1_day, month_num, leap_year, count(*) AS n_rows FROM (
  SELECT o.month, {_key('o.month')} FROM operating o
  WHERE NOT EXISTS (SELECT 1 FROM cal c WHERE {_key_match('c', 'o.month')}))
GROUP BY ALL""")
EXPLODE_SEQUENCE_SQL = forecast_sql(
    "SELECT loc_num, date_forecast, months_predict, unnest(range(0, months_predict + 1))::INT AS seq_row "
    "FROM locations WHERE months_predict >= 0")
ADD_SALES_DAYS_SQL = forecast_sql(
    f"SELECT loc_num, shutdown, reopen, CASE WHEN reopen >= shutdown THEN "
    f"{_non_sundays('shutdown', 'reopen')} END::INT AS sales_days FROM c_projects")
ADD_MONTH_DISTANCE_SQL = forecast_sql(
    f"SELECT loc_num, shutdown, reopen, {_mb('shutdown', 'reopen')}::INT AS month_distance FROM c_projects")
EXPAND_PROJECT_MONTHS_SQL = forecast_sql("SELECT loc_num, shutdown, reopen, month FROM project_months")
ADD_PROJECT_DAYS_LOST_SQL = forecast_sql("SELECT * FROM project_losses")
TRAILING_HISTORY_SQL = forecast_sql("SELECT loc_num, month_num::INT AS month_num, days FROM trailing_days")
JOIN_DAY_CALENDAR_SQL = forecast_sql(f"SELECT {KEY_COLS}, days_max_cal AS days_max FROM with_cal")
CAP_DAYS_BY_HISTORY_SQL = forecast_sql(f"SELECT {KEY_COLS}, days_max FROM capped")
FIRST_ROW_PER_LOCATION_SQL = forecast_sql(
    "SELECT loc_num, date_forecast, min(month) AS first_month FROM capped GROUP BY ALL")
APPLY_DAYS_LOST_SQL = forecast_sql(f"SELECT {KEY_COLS}, days::INT AS days FROM selling")
ADD_AGE_BANDS_SQL = forecast_sql(f"SELECT {KEY_COLS}, age, age_years, age_group FROM forecast")
DISTINCT_VINTAGE_MONTHS_SQL = forecast_sql("SELECT * FROM vintage_months")
ADD_INFLATION_RATES_SQL = forecast_sql(
    "SELECT month, date_forecast, months_out::INT AS months_out, annual_rate, monthly_rate FROM monthly")
PRICE_SHIFT_MONTHS_SQL = forecast_sql("SELECT date_forecast, first_month, shift::INT AS shift FROM shifts")
JOIN_BASE_INFLATION_SQL = forecast_sql(
    f"SELECT {KEY_COLS}, reported_month, base_inflation AS inflation_factor FROM with_base")
IMPUTE_GROUP_MEAN_SQL = forecast_sql(
    f"SELECT {KEY_COLS}, reported_month, location_type_code AS concept_code, "
    "inflation_imputed AS inflation_factor FROM imputed")
JOIN_INFLATION_CURVE_SQL = forecast_sql(
    f"SELECT {KEY_COLS}, inflation_imputed AS inflation_factor, incremental_time_inflation FROM numbered")
APPLY_LAGGED_INFLATION_SQL = forecast_sql(
    f"SELECT {KEY_COLS}, inflation_lagged AS inflation_factor FROM lagged")
PRORATE_PRICE_CHANGE_SQL = forecast_sql(f"SELECT {KEY_COLS}, inc_applied FROM priced")
APPLY_PRICE_CHANGE_SQL = forecast_sql(f"SELECT {KEY_COLS}, inflation_factor FROM inflated")
MASK_BEYOND_VISION_SQL = forecast_sql(
    f"SELECT {KEY_COLS}, CASE WHEN month < date_forecast + INTERVAL 12 MONTH THEN gocf0 END AS gocf "
    "FROM factored", scope=_BACKTEST)
FILL_FORWARD_SQL = forecast_sql(f"SELECT {KEY_COLS}, gocf FROM frozen", scope=_BACKTEST)
ATTACH_CANNIBALIZATION_SQL = FILL_FORWARD_SQL
ATTACH_REINVESTMENT_FACTOR_SQL = forecast_sql(
    f"SELECT {KEY_COLS}, reinvestment_factor FROM frozen", scope=_BACKTEST)
CHECK_OPEN_DATES_SQL = forecast_sql("SELECT loc_num, date_forecast FROM c_locations WHERE open_date IS NULL")
CHECK_LOCATION_CODES_SQL = forecast_sql(
    "SELECT DISTINCT loc_num FROM with_cal WHERE location_type_code IS NULL")
CHECK_INTERVAL_ORDER_SQL = forecast_sql(
    "SELECT loc_num, shutdown, reopen FROM c_projects WHERE shutdown > reopen")
CHECK_INFLATION_PRESENT_SQL = forecast_sql(
    f"SELECT {KEY_COLS} FROM inflated WHERE inflation_factor IS NULL OR isnan(inflation_factor)")
CHECK_INFLATION_CEILING_SQL = forecast_sql(
    f"SELECT {KEY_COLS}, inflation_factor FROM inflated WHERE inflation_factor > 10 "
    "AND NOT isnan(inflation_factor)")
CHECK_DAYS_PRESENT_SQL = forecast_sql(f"SELECT {KEY_COLS} FROM selling WHERE days IS NULL")
_UNIQUE_KEYS = """
unique_key_findings AS (
  SELECT 'locations' AS table_name, loc_num, date_forecast AS key_date, count(*) AS n_rows
  FROM c_locations GROUP BY 1, 2, 3 HAVING count(*) > 1
  UNION ALL
  SELECT 'sales_monthly', loc_num, month, count(*) FROM c_sales
  WHERE loc_num IN (SELECT loc_num FROM c_locations) GROUP BY 1, 2, 3 HAVING count(*) > 1
  UNION ALL
  SELECT 'cannibalization', loc_num, month, count(*) FROM c_canni GROUP BY 1, 2, 3 HAVING count(*) > 1
  UNION ALL
  SELECT 'reinvestment_factors', loc_num, month, count(*) FROM c_reinv
  GROUP BY 1, 2, 3 HAVING count(*) > 1)"""
CHECK_UNIQUE_KEYS_SQL = forecast_sql("SELECT * FROM unique_key_findings", extra_ctes="," + _UNIQUE_KEYS)
VALIDATE_INPUTS_SQL = forecast_sql("""
SELECT check_name, loc_num, count(*) AS n_rows FROM (
  SELECT 'check_open_dates' AS check_name, loc_num FROM c_locations WHERE open_date IS NULL
  UNION ALL SELECT DISTINCT 'check_location_codes', loc_num FROM with_cal WHERE location_type_code IS NULL
  UNION ALL SELECT 'check_interval_order', loc_num FROM c_projects WHERE shutdown > reopen
  UNION ALL SELECT 'check_inflation_present', loc_num FROM inflated
            WHERE inflation_factor IS NULL OR isnan(inflation_factor)
  UNION ALL SELECT 'check_inflation_ceiling', loc_num FROM inflated
            WHERE inflation_factor > 10 AND NOT isnan(inflation_factor)
  UNION ALL SELECT 'check_days_present', loc_num FROM selling WHERE days IS NULL
  UNION ALL SELECT 'check_unique_keys', loc_num FROM unique_key_findings)
GROUP BY ALL""", extra_ctes="," + _UNIQUE_KEYS)
CONFORM_INPUTS_SQL = forecast_sql("""
SELECT * FROM (VALUES
  ('locations', (SELECT count(*) FROM locations), (SELECT count(*) FROM c_locations)),
  ('sales_monthly', (SELECT count(*) FROM sales_monthly), (SELECT count(*) FROM c_sales)),
  ('projects', (SELECT count(*) FROM projects), (SELECT count(*) FROM c_projects)),
  ('cannibalization', (SELECT count(*) FROM cannibalization), (SELECT count(*) FROM c_canni)),
  ('reinvestment_factors', (SELECT count(*) FROM reinvestment_factors), (SELECT count(*) FROM c_reinv)),
  ('sales_restatements', (SELECT count(*) FROM sales_restatements), (SELECT count(*) FROM c_restated))
) t(table_name, rows_in, rows_out)""", extra_ctes="," + _restatement_ctes())
NORMALIZE_LOCATION_KEY_SQL = forecast_sql(
    f"SELECT {_pad('loc_num')} AS loc_num, date_forecast, months_predict, open_date, close_date, "
    "location_type_code, price_group FROM locations")
PARSE_DATE_COLUMNS_SQL = forecast_sql(
    f"SELECT loc_num, {_date('date_forecast')} AS date_forecast, months_predict, "
    f"{_date('open_date')} AS open_date, coalesce({_date('close_date')}, DATE '2200-01-01') AS close_date, "
    "location_type_code, price_group FROM locations")
SCAN_SALES_MONTHLY_SQL = "SELECT * FROM sales_monthly"
UPSERT_HISTORY_RESTATEMENTS_SQL = forecast_sql("SELECT * FROM merged_history",
                                               extra_ctes="," + _restatement_ctes())
LATEST_RESTATEMENTS_SQL = forecast_sql("SELECT * FROM restated_winner", extra_ctes="," + _restatement_ctes())
REFRESHED_FORECAST_SQL = forecast_sql("SELECT * FROM forecast", history="merged_history",
                                      extra_ctes="," + _restatement_ctes())
FORECAST_VINTAGE_SUMMARY_SQL = forecast_sql("""
SELECT date_forecast, concept_code, count(DISTINCT loc_num) AS n_locations, count(*) AS n_rows,
       sum(days) AS total_days, avg(inflation_factor) AS mean_inflation_factor
FROM forecast GROUP BY ALL""")
BACKTEST_INFLATION_ERRORS_SQL = forecast_sql("""
SELECT f.date_forecast, f.concept_code,
       date_diff('month', date_trunc('month', f.date_forecast - INTERVAL 15 DAY) - INTERVAL 1 MONTH, f.month)::INT AS months_ahead,
       count(*) AS n_rows, avg(f.inflation_factor) AS mean_forecast, avg(h.inflation_factor_ending) AS mean_actual,
       avg(abs(f.inflation_factor - h.inflation_factor_ending)) AS mean_abs_error
FROM forecast f JOIN c_sales h ON h.loc_num = f.loc_num AND h.month = f.month
WHERE h.month <= DATE '2026-12-01' AND NOT isnan(h.inflation_factor_ending)
GROUP BY ALL""", scope=_BACKTEST)
FORECAST_VINTAGE_CHANGES_SQL = forecast_sql(""", steps AS (
  SELECT a.loc_num, a.date_forecast, max(b.date_forecast) AS previous_forecast
  FROM c_locations a JOIN c_locations b ON b.loc_num = a.loc_num AND b.date_forecast < a.date_forecast
  GROUP BY ALL),
spans AS (
  SELECT *, unnest(generate_series(
    date_trunc('month', date_forecast) - CASE WHEN day(date_forecast) < 16 THEN INTERVAL 1 MONTH ELSE INTERVAL 0 MONTH END,
    date_trunc('month', previous_forecast) + INTERVAL 119 MONTH, INTERVAL 1 MONTH))::DATE AS month
  FROM steps)
SELECT s.loc_num, s.date_forecast, s.month, s.previous_forecast,
       CASE WHEN b.loc_num IS NULL THEN 'added' WHEN a.loc_num IS NULL THEN 'dropped' ELSE 'kept' END AS change,
       b.days AS days_before, a.days AS days_after,
       b.inflation_factor AS inflation_before, a.inflation_factor AS inflation_after
FROM spans s
LEFT JOIN forecast a ON a.loc_num = s.loc_num AND a.date_forecast = s.date_forecast AND a.month = s.month
LEFT JOIN forecast b ON b.loc_num = s.loc_num AND b.date_forecast = s.previous_forecast AND b.month = s.month
WHERE a.loc_num IS NOT NULL OR b.loc_num IS NOT NULL""")
FIND_HISTORY_GAPS_SQL = forecast_sql(""", trading AS (
  SELECT loc_num, greatest(date_trunc('month', min(open_date)), (SELECT min(month) FROM c_sales)) AS first,
         least(date_trunc('month', max(close_date)), DATE '2026-12-01') AS last
  FROM c_locations GROUP BY loc_num HAVING min(open_date) IS NOT NULL),
expected AS (SELECT loc_num, unnest(generate_series(first, last, INTERVAL 1 MONTH))::DATE AS month FROM trading),
missing AS (
  SELECT loc_num, month, 12 * year(month) + month(month) - row_number() OVER (PARTITION BY loc_num ORDER BY month) AS run
  FROM expected ANTI JOIN (SELECT loc_num, month FROM c_sales WHERE days IS NOT NULL) USING (loc_num, month))
SELECT loc_num, min(month) AS gap_start, max(month) AS gap_end, count(*)::INT AS n_months
FROM missing GROUP BY loc_num, run""")
STREAM_HISTORY_LOAD_SQL = forecast_sql("""
SELECT month, count(*) AS n_rows,
       count(DISTINCT loc_num) FILTER (days IS NOT NULL AND loc_num <> '00000') AS n_locations,
       coalesce(sum(days) FILTER (loc_num <> '00000'), 0)::BIGINT AS total_days,
       avg(inflation_factor_ending) FILTER (loc_num <> '00000' AND NOT isnan(inflation_factor_ending)) AS mean_price_level
FROM c_sales GROUP BY month""")
QUARANTINE_INPUTS_SQL = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, {_pad('loc_num')} AS loc_num, {column} AS bad_text, count(*) AS n_rows
FROM {table} WHERE {column} IS NOT NULL AND {_date(column)} IS NULL {"AND close_date NOT IN ('null', 'NULL', '')"
                                                                     if column == 'close_date' else ''} GROUP BY ALL"""
    for table, column in (
        ("locations", "date_forecast"), ("locations", "open_date"), ("locations", "close_date"), ("sales_monthly", "month"),
        ("sales_monthly", "open_date"), ("projects", "shutdown"), ("projects", "reopen"), ("cannibalization", "month"),
        ("reinvestment_factors", "month"), ("sales_restatements", "month")))
MEASURE_PROJECT_DOWNTIME_SQL = forecast_sql(""", closed AS (
  SELECT loc_num, shutdown, reopen, unnest(generate_series(shutdown, reopen, INTERVAL 1 DAY))::DATE AS day
  FROM c_projects WHERE shutdown <= reopen),
each AS (SELECT loc_num, shutdown, reopen, date_trunc('month', day)::DATE AS month, count(*) AS n
         FROM closed WHERE dayofweek(day) <> 0 GROUP BY ALL),
merged AS (SELECT loc_num, date_trunc('month', day)::DATE AS month, count(DISTINCT day) AS n
           FROM closed WHERE dayofweek(day) <> 0 GROUP BY ALL)
SELECT loc_num, month, count(*)::INT AS n_projects, m.n::INT AS days_closed, max(e.n)::INT AS largest_loss,
       (m.n - max(e.n))::INT AS days_understated
FROM each e JOIN merged m USING (loc_num, month) GROUP BY loc_num, month, m.n""")
FIT_INFLATION_RATES_SQL = forecast_sql(f""", sample AS (
  SELECT v.date_forecast, v.location_type_code, v.reported_month, s.loc_num, s.month, ln(s.inflation_factor_ending) AS y,
         {_mb('v.reported_month', 's.month')} AS t
  FROM (SELECT DISTINCT loc_num, date_forecast, location_type_code, reported_month FROM lv) v
  JOIN c_sales s ON s.loc_num = v.loc_num AND s.month <= v.reported_month AND s.month > v.reported_month - INTERVAL 12 MONTH
  WHERE s.inflation_factor_ending > 0 AND isfinite(s.inflation_factor_ending)),
centred AS (
  SELECT *, t - avg(t) OVER w AS dt, y - avg(y) OVER w AS dy FROM sample
  WINDOW w AS (PARTITION BY date_forecast, location_type_code, loc_num))
SELECT date_forecast, location_type_code, exp(12 * sum(dt * dy) / sum(dt * dt)) AS fitted_rate,
       least(greatest(b + (1.025 - b) * ({_mb("DATE '2026-01-01'", 'reported_month')} + 2) / 12.0, b), 1.025)::DOUBLE AS assumed_rate,
       count(*) AS n_rows, count(DISTINCT loc_num) AS n_locations
FROM (SELECT *, CASE WHEN reported_month < DATE '2025-04-01' THEN 1.0 ELSE {LIVE_RATE} END AS b FROM centred)
GROUP BY date_forecast, location_type_code, reported_month, b HAVING sum(dt * dt) > 0.01""")


def backtest_as_known_sql(vintage: str) -> str:
    """The backtest of one vintage from the history known on its date."""
    known = f"""{_restatement_ctes(vintage)},
known AS (SELECT * FROM merged_history WHERE month + INTERVAL 1 MONTH + INTERVAL 15 DAY <= DATE '{vintage}'),
of_vintage AS (SELECT * FROM c_locations WHERE date_forecast = DATE '{vintage}')"""
    ctes = ",".join([conformed_ctes(), known, calendar_ctes("known", vintage, EVERY_LEAP),
                     selling_day_ctes("known", "of_vintage"), inflation_ctes(BACKTEST_RATE, "known"), factor_ctes(True)])
    return f"WITH {ctes} SELECT * FROM forecast"


UPDATE_FORECAST_INCREMENTALLY_SQL = f"""
SELECT loc_num, date_forecast, month, a.days AS days_before, b.days AS days_after,
       a.inflation_factor AS inflation_before, b.inflation_factor AS inflation_after
FROM ({FORECAST_LIVE_SQL}) a FULL JOIN ({REFRESHED_FORECAST_SQL}) b USING (loc_num, date_forecast, month)
WHERE a.days IS DISTINCT FROM b.days OR a.inflation_factor IS NULL OR b.inflation_factor IS NULL
   OR abs(a.inflation_factor - b.inflation_factor) > 1e-9 * greatest(a.inflation_factor, b.inflation_factor)"""
CAP_YOUNG_LOCATIONS_SQL = forecast_sql(""", ocl AS (
  SELECT loc_num, month, max(days) AS days, row_number() OVER (PARTITION BY loc_num ORDER BY month) AS nth,
         row_number() OVER (PARTITION BY loc_num ORDER BY month DESC) AS nth_last, count(*) OVER (PARTITION BY loc_num) AS n
  FROM reported WHERE loc_num IN (SELECT loc_num FROM c_locations WHERE location_type_code = 'OCL') GROUP BY loc_num, month),
compared AS (SELECT *, count(*) OVER (PARTITION BY loc_num) AS wanted FROM ocl WHERE n < 12 AND nth > 1 AND days IS NOT NULL),
pairs AS (
  SELECT y.loc_num, o.loc_num AS peer, sum(abs(y.days - o.days)) AS distance
  FROM compared y JOIN ocl o ON o.month = y.month AND o.n >= 12 AND o.days IS NOT NULL
  GROUP BY y.loc_num, o.loc_num, y.wanted HAVING count(*) = y.wanted),
peers AS (SELECT *, count(*) OVER (PARTITION BY loc_num) AS n_peers, max(distance) OVER (PARTITION BY loc_num) AS max_distance
          FROM (SELECT *, rank() OVER (PARTITION BY loc_num ORDER BY distance) AS r FROM pairs) WHERE r <= 10),
latest AS (SELECT loc_num, month(month) AS month_num, max_by(coalesce(days, -1), month) AS days
           FROM ocl WHERE n >= 12 AND nth_last <= 12 GROUP BY ALL)
SELECT p.loc_num, l.month_num::INT AS month_num, trunc(median(l.days))::INT AS days_cap, p.n_peers::INT AS n_peers,
       p.max_distance::INT AS max_distance
FROM peers p JOIN latest l ON l.loc_num = p.peer AND l.days >= 0 GROUP BY ALL""")

# Query name -> the statement of its result.
QUERY_SQL = {
    "update_forecast_incrementally": UPDATE_FORECAST_INCREMENTALLY_SQL,
    "fit_inflation_rates": FIT_INFLATION_RATES_SQL,
    "measure_project_downtime": MEASURE_PROJECT_DOWNTIME_SQL,
    "quarantine_inputs": QUARANTINE_INPUTS_SQL,
    "stream_history_load": STREAM_HISTORY_LOAD_SQL,
    "add_age_bands": ADD_AGE_BANDS_SQL,
    "add_inflation_rates": ADD_INFLATION_RATES_SQL,
    "add_month_distance": ADD_MONTH_DISTANCE_SQL,
    "add_month_info": ADD_MONTH_INFO_SQL,
    "add_open_close_calendar_days": ADD_OPEN_CLOSE_CALENDAR_DAYS_SQL,
    "add_open_close_sales_days": ADD_OPEN_CLOSE_SALES_DAYS_SQL,
    "add_operating_window": ADD_OPERATING_WINDOW_SQL,
    "add_project_days_lost": ADD_PROJECT_DAYS_LOST_SQL,
    "add_reporting_cutoff": ADD_REPORTING_CUTOFF_SQL,
    "add_sales_days": ADD_SALES_DAYS_SQL,
    "add_year_info": ADD_YEAR_INFO_SQL,
    "apply_days_lost": APPLY_DAYS_LOST_SQL,
    "apply_lagged_inflation": APPLY_LAGGED_INFLATION_SQL,
    "apply_price_change": APPLY_PRICE_CHANGE_SQL,
    "attach_cannibalization": ATTACH_CANNIBALIZATION_SQL,
    "attach_reinvestment_factor": ATTACH_REINVESTMENT_FACTOR_SQL,
    "build_day_calendar": DAY_CALENDAR_SQL,
    "cap_days_by_history": CAP_DAYS_BY_HISTORY_SQL,
    "check_days_present": CHECK_DAYS_PRESENT_SQL,
    "check_inflation_ceiling": CHECK_INFLATION_CEILING_SQL,
    "check_inflation_present": CHECK_INFLATION_PRESENT_SQL,
    "check_interval_order": CHECK_INTERVAL_ORDER_SQL,
    "check_location_codes": CHECK_LOCATION_CODES_SQL,
    "check_open_dates": CHECK_OPEN_DATES_SQL,
    "check_unique_keys": CHECK_UNIQUE_KEYS_SQL,
    "conform_inputs": CONFORM_INPUTS_SQL,
    "consolidate_days_lost": PROJECT_DAYS_LOST_SQL,
    "cumulative_inflation": INFLATION_CURVE_SQL,
    "distinct_vintage_months": DISTINCT_VINTAGE_MONTHS_SQL,
    "enrich_locations": ENRICH_LOCATIONS_SQL,
    "enrich_monthly_sales": ENRICH_MONTHLY_SALES_SQL,
    "expand_horizon": EXPAND_HORIZON_SQL,
    "expand_project_months": EXPAND_PROJECT_MONTHS_SQL,
    "explode_sequence": EXPLODE_SEQUENCE_SQL,
    "fill_forward": FILL_FORWARD_SQL,
    "filter_operating_months": FILTER_OPERATING_MONTHS_SQL,
    "filter_reported_months": FILTER_REPORTED_MONTHS_SQL,
    "first_row_per_location": FIRST_ROW_PER_LOCATION_SQL,
    "flag_price_change_window": FLAG_PRICE_CHANGE_WINDOW_SQL,
    "forecast_backtest": FORECAST_BACKTEST_SQL,
    "forecast_live": FORECAST_LIVE_SQL,
    "forecast_selling_days": FORECAST_SELLING_DAYS_SQL,
    "impute_group_mean": IMPUTE_GROUP_MEAN_SQL,
    "inflation_curve": INFLATION_CURVE_SQL,
    "join_base_inflation": JOIN_BASE_INFLATION_SQL,
    "join_day_calendar": JOIN_DAY_CALENDAR_SQL,
    "join_inflation_curve": JOIN_INFLATION_CURVE_SQL,
    "latest_analog_rows": LATEST_ANALOG_ROWS_SQL,
    "mask_beyond_vision": MASK_BEYOND_VISION_SQL,
    "median_analog_days": MEDIAN_ANALOG_DAYS_SQL,
    "missing_calendar_keys": MISSING_CALENDAR_KEYS_SQL,
    "normalize_location_key": NORMALIZE_LOCATION_KEY_SQL,
    "parse_date_columns": PARSE_DATE_COLUMNS_SQL,
    "patch_leap_calendar": DAY_CALENDAR_SQL,
    "price_shift_months": PRICE_SHIFT_MONTHS_SQL,
    "project_days_lost": PROJECT_DAYS_LOST_SQL,
    "prorate_price_change": PRORATE_PRICE_CHANGE_SQL,
    "refresh_forecast_after_restatements": REFRESHED_FORECAST_SQL,
    "relabel_leap_donors": RELABEL_LEAP_DONORS_SQL,
    "scan_parquet": SCAN_SALES_MONTHLY_SQL,
    "stage_forecast_inputs": ENRICH_LOCATIONS_SQL,
    "stream_latest_restatements": LATEST_RESTATEMENTS_SQL,
    "trailing_history": TRAILING_HISTORY_SQL,
    "upsert_history_restatements": UPSERT_HISTORY_RESTATEMENTS_SQL,
    "validate_inputs": VALIDATE_INPUTS_SQL,
}
