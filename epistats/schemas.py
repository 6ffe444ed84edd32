"""Schemas of all inputs and stored tables, as ordered mappings of column name to Spark SQL type."""

from collections.abc import Mapping

CASES = "cases"
DEATHS = "deaths"
INDICATORS = (CASES, DEATHS)

# Sentinel values for the feed's aggregate row, a shape with no country code, and a location
# prefix with no country code.
AGGREGATE_COUNTRY = "EU/EEA (total)"
UNCODED_SHAPE = "-99"
UNKNOWN_CODE = "not found"

LANDED_DOCUMENTS = {
    "file_id": "bigint",
    "fetched_at": "timestamp_ntz",
    "body": "string",
}
LANDED_ARCHIVES = {
    "archive_id": "bigint",
    "fetched_at": "timestamp_ntz",
    "content": "binary",
}
SHAPES = {"shape_id": "bigint", "iso_a3": "string", "geometry": "string"}
ISO_CODES = {"iso2": "string", "iso3": "string"}

# The fields of a record in the weekly feed.
FEED_FIELDS = {
    "country": "string",
    "country_code": "string",
    "continent": "string",
    "population": "bigint",
    "indicator": "string",
    "year_week": "string",
    "source": "string",
    "note": "string",
    "weekly_count": "bigint",
    "cumulative_count": "bigint",
    "rate_14_day": "double",
}
COUNTS = ("weekly_count", "cumulative_count")
RATES = FEED_FIELDS | {"date": "date", "updated_at": "timestamp_ntz"}
RATES_KEY = ("country_code", "date", "indicator")
STORED_RATES = {"row_id": "bigint"} | RATES

# The measure columns of the vaccination feed.
VACCINATION_MEASURES = {
    "new_persons_vaccinated": "bigint",
    "cumulative_persons_vaccinated": "bigint",
    "new_persons_fully_vaccinated": "bigint",
    "cumulative_persons_fully_vaccinated": "bigint",
    "new_vaccine_doses_administered": "bigint",
    "cumulative_vaccine_doses_administered": "bigint",
}
DOSES = "new_vaccine_doses_administered"
VACCINATED = "cumulative_persons_vaccinated"
FULLY_VACCINATED = "cumulative_persons_fully_vaccinated"
VACCINATION_REPORT = {"date": "date", "location_key": "string"} | VACCINATION_MEASURES
VACCINATIONS = VACCINATION_REPORT | {
    "new_vaccine_doses_administered_brand_a": "bigint",
    "received_at": "timestamp_ntz",
}

# Maps each profile CSV header to its stored column name and type.
# Dashboards depend on these names, including the misspelled gpd_per_capita.
PROFILE_HEADERS = {
    "Country": ("country", "string"),
    "Region": ("region", "string"),
    "Population": ("population", "bigint"),
    "Area (sq. mi.)": ("area_in_sqr_mi", "bigint"),
    "Pop. Density (per sq. mi.)": ("populational_density_sqr_mi", "string"),
    "Coastline (coast/area ratio)": ("coastline", "string"),
    "Net migration": ("net_migration", "string"),
    "Infant mortality (per 1000 births)": (
        "infant_mortality_per_1000_births",
        "string",
    ),
    "GDP ($ per capita)": ("gpd_per_capita", "double"),
    "Literacy (%)": ("literacy_percentage", "string"),
    "Phones (per 1000)": ("phones_per_1000", "string"),
    "Arable (%)": ("arable_percentage", "string"),
    "Crops (%)": ("crops_percentage", "string"),
    "Other (%)": ("other_percentage", "string"),
    "Climate": ("climate_classification", "string"),
    "Birthrate": ("birth_rate", "string"),
    "Deathrate": ("death_rate", "string"),
    "Agriculture": ("agriculture_rate", "string"),
    "Industry": ("industry_rate", "string"),
    "Service": ("service_rate", "string"),
}
PROFILES = dict(PROFILE_HEADERS.values())
STORED_PROFILES = {"profile_id": "bigint"} | PROFILES

# Profile columns joined onto the weekly rows, which already have country and population.
PROFILE_DETAILS = {
    name: data_type
    for name, data_type in PROFILES.items()
    if name not in ("country", "population")
}
PROFILE_MEASURES = tuple(name for name in PROFILE_DETAILS if name != "region")
TEXT_MEASURES = tuple(name for name in PROFILE_MEASURES if PROFILES[name] == "string")

COORDINATES = {"country_long": "double", "country_lat": "double"}
WIDE = RATES | PROFILE_DETAILS | VACCINATION_MEASURES | COORDINATES


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
