"""DuckDB SQL for the expected results of the travel queries, excluding generated IDs."""

from starwright.expected_sql import (
    PORTS,
    VISA_CATEGORY,
    count_where,
    to_integer,
    number,
    sas_date,
    text_date,
)

# Values are listed in code order.
ARRIVAL_FLAGS = "list_append(string_split('GZTOPAKUHFBMNQJRI', ''), 'null')"
DEPARTURE_FLAGS = "list_append(string_split('ORKNDIQJWLMVTYZG', ''), 'null')"
AIRPORT_TYPES = "['closed', 'small_airport', 'medium_airport', 'large_airport', 'heliport', 'seaplane_base', 'balloonport']"
RACES = "['Hispanic or Latino', 'White', 'Asian', 'Black or African-American', 'American Indian and Alaska Native']"
VISA_TYPES = (
    "string_split('B1 E1 E2 I I1 GMB WB B2 WT CP CPL GMT SBP F1 F2 M1 M2', ' ')"
)


def _signed_degrees_sql(column: str, positive_suffix: str) -> str:
    return f"{number(f'{column}[:-2]')} * CASE WHEN ends_with({column}, '{positive_suffix}') THEN 1 ELSE -1 END"


def _code_list_usage_sql(
    table_name: str, values_sql: str, source_table: str, column: str
) -> str:
    return f"""
        SELECT '{table_name}' AS table_name, value, list_position({values_sql}, value) AS code,
            (SELECT count(*) FROM {source_table} WHERE {column} = value) AS source_rows
        FROM (SELECT unnest({values_sql}) AS value)"""


DECODED_ARRIVALS = f"""
    SELECT {to_integer('cicid')} AS cic_id, {to_integer('i94yr', 'INT')} AS year, {to_integer('i94mon', 'INT')} AS month,
        i94port AS city_code, nullif(i94addr, '') AS state_code, {sas_date('arrdate')} AS arrival_date,
        {sas_date('depdate')} AS departure_date, {to_integer('i94mode', 'INT')} AS mode, 'United States' AS country,
        matflag, coalesce(list_position({ARRIVAL_FLAGS}, coalesce(entdepa, 'null')), 0) AS entdepa_code,
        coalesce(list_position({DEPARTURE_FLAGS}, coalesce(entdepd, 'null')), 0) AS entdepd_code,
        CASE WHEN dtaddto = 'D/S' THEN DATE '1900-01-01' ELSE {text_date('dtaddto', '%m%d%Y')} END AS dtaddto,
        {text_date('dtadfile', '%Y%m%d')} AS dtadfile, occup, {to_integer('count', 'INT')} AS count
    FROM (
        SELECT DISTINCT cicid, i94yr, i94mon, i94port, i94addr, arrdate, depdate, i94mode, matflag,
            entdepa, entdepd, dtaddto, dtadfile, occup, count
        FROM arrivals
    )"""

DROPPED_RECORDS_PER_COLUMN = f"""
    WITH marked AS (SELECT row_number() OVER () AS record, COLUMNS(*) IS NULL FROM ({DECODED_ARRIVALS})),
    cells AS (
        SELECT *, sum(is_missing::INT) OVER (PARTITION BY record) AS gaps
        FROM (UNPIVOT marked ON COLUMNS(* EXCLUDE record) INTO NAME column_name VALUE is_missing)
    )
    SELECT column_name, count(*) AS records, {count_where('is_missing')} AS missing,
        {count_where('is_missing AND gaps = 1')} AS missing_alone
    FROM cells GROUP BY ALL"""

FLIGHTS = f"""
    SELECT {to_integer('cicid')} AS cic_id, airline, {to_integer('admnum')} AS admin_num, fltno AS flight_number,
        visatype AS visa_type, visapost
    FROM (SELECT DISTINCT cicid, airline, admnum, fltno, visatype, visapost FROM arrivals)"""

PERSONS = f"""
    SELECT {to_integer('cicid')} AS cic_id, {to_integer('i94res', 'INT')} AS country_residence,
        {to_integer('i94cit', 'INT')} AS country_citizenship, {to_integer('biryear', 'INT')} AS birth_year, gender,
            insnum AS ins_num
    FROM (SELECT DISTINCT cicid, i94cit, i94res, biryear, gender, insnum FROM arrivals)"""

AIRPORT_PLACES = """
    SELECT upper(municipality) AS city, iso_region[4:8] AS state_code, 'United States' AS country FROM airports"""

CITY_COORDINATES = f"""
    SELECT upper(city) AS city, {_signed_degrees_sql('latitude', 'N')} AS latitude, {_signed_degrees_sql('longitude', 'E')} AS longitude
    FROM (SELECT DISTINCT city, latitude, longitude FROM city_temperatures WHERE country = 'United States')"""

CITY_RACES = f"""
    SELECT upper(city || state_code) AS idx, list_position({RACES}, race) AS race_code FROM city_demographics"""

CODE_LIST_USAGE = f"""
    {_code_list_usage_sql('dim_immigration_entdepa', ARRIVAL_FLAGS, 'arrivals', "coalesce(entdepa, 'null')")}
    UNION ALL {_code_list_usage_sql('dim_immigration_entdepd', DEPARTURE_FLAGS, 'arrivals', "coalesce(entdepd, 'null')")}
    UNION ALL {_code_list_usage_sql('dim_airport_type', AIRPORT_TYPES, 'airports', 'type')}
    UNION ALL {_code_list_usage_sql('dim_demographics_race', RACES, 'city_demographics', 'race')}
    UNION ALL SELECT 'dim_immigration_visa', visatype, {VISA_CATEGORY},
        (SELECT count(*) FROM arrivals WHERE arrivals.visatype = listed.visatype)
    FROM (SELECT unnest({VISA_TYPES}) AS visatype) listed"""

READINGS_WITH_AIRPORTS = f"""
    SELECT {text_date('dt')} AS date, {number('average_temperature')} AS avg_temp, upper(city) AS temperature_city,
        ident, name AS airport_name, iata_code, upper(municipality) AS airport_city
    FROM (
        SELECT DISTINCT dt, average_temperature, average_temperature_uncertainty, city
        FROM city_temperatures WHERE country = 'United States'
    ) JOIN airports ON upper(city) = upper(municipality)"""

AIRPORTS_WITH_PORTS = f"""
    SELECT DISTINCT city, port_code, iso_region[4:8] AS state_code, ident, name AS airport_name
    FROM airports JOIN {PORTS} ON city = upper(municipality)"""

ARRIVALS_WITH_CITY = f"""
    SELECT DISTINCT {to_integer('cicid')} AS cic_id, i94port AS city_code, i94addr AS state_code,
        {sas_date('arrdate')} AS arrival_date, {sas_date('depdate')} AS departure_date, city
    FROM arrivals JOIN {PORTS} ON i94port = port_code"""

ARRIVALS_WITH_COORDINATES = f"""
    SELECT DISTINCT cic_id, arrival_date, city_code, city, latitude, longitude
    FROM ({ARRIVALS_WITH_CITY}) JOIN ({CITY_COORDINATES}) USING (city)"""

SITES_WITH_POPULATION = f"""
    SELECT DISTINCT s.city, latitude, longitude, state_code, {to_integer(number('male_population'))} AS male_pop,
        {to_integer(number('female_population'))} AS female_pop, {to_integer(number('d.foreign_born'))} AS foreign_born
    FROM ({CITY_COORDINATES}) s JOIN city_demographics d ON s.city = upper(d.city)"""

CURRENT_ARRIVALS = f"""
    SELECT {to_integer('cicid')} AS cic_id, {sas_date('arrdate')} AS arrival_date, {sas_date('depdate')} AS departure_date,
        i94port AS city_code, i94addr AS state_code, visatype AS visa_type, fltno AS flight_number, file_path
    FROM arrivals WHERE cic_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cic_id ORDER BY
        file_path DESC, depdate DESC, arrdate DESC, i94port DESC, i94addr DESC, visatype DESC, fltno DESC) = 1"""

RECODED_FLAGS = f"""
    SELECT {to_integer('cicid')} AS cic_id,
        coalesce(list_position({ARRIVAL_FLAGS}, coalesce(entdepa, 'null'))::VARCHAR, entdepa) AS entdepa_code,
        coalesce(list_position({DEPARTURE_FLAGS}, coalesce(entdepd, 'null'))::VARCHAR, entdepd) AS entdepd_code, matflag
    FROM arrivals"""
