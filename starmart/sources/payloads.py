"""Flatten JSON responses from the people-in-space API to one row per person."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.reader import SourceReader
from starmart.sources.schemas import CREW_PAYLOADS


@dataclass(frozen=True)
class Crew:
    """A head count and the (name, craft) of each person."""

    number: int
    people: tuple[tuple[str, str], ...]


STANDBY_CREW = Crew(2, (("Ilvo Tarnesk", "Standby"), ("Runa Oskvel", "Standby")))
DEFAULT_GREETING = "Hello! :)"

_PEOPLE_SCHEMA = "array<struct<name: string, craft: string>>"

# Names are parsed as variants, because a string field would also accept numbers and objects.
_RESPONSES_SCHEMA = """array<struct<
    number: int, people: array<struct<name: variant, craft: variant>>, end_mark: string>>"""
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def explode_people(
    responses: DataFrame,
    fallback: Crew = STANDBY_CREW,
    greeting: str = DEFAULT_GREETING,
) -> DataFrame:
    """Explode each response into one row per person, with a greeting message.

    If the fetch failed or the body does not match the schema, ``fallback`` replaces the entire
    response. ``number`` is passed through unchanged, even if it differs from the list's length.
    """
    # Spark's JSON parser ignores content after the first value. To detect trailing content, wrap
    # the body in an array whose second element is a sentinel that the body cannot forge.
    sentinel = F.md5("body")
    wrapped = F.concat(
        F.lit("["), "body", F.lit(',{"end_mark":"'), sentinel, F.lit('"}]')
    )
    parsed = responses.withColumn(
        "parsed", F.from_json(wrapped, _RESPONSES_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    response = F.get("parsed", 0)
    is_valid = (
        (F.col("http_status") < 400)
        & (F.get("parsed", 1)["end_mark"] == sentinel)
        & response["number"].isNotNull()
        & F.forall(response["people"], _is_person)
    )
    fallback_people = F.array(
        *(F.struct(F.lit(name), F.lit(craft)) for name, craft in fallback.people)
    )
    used_fallback = F.col("used_fallback")
    exploded = parsed.withColumn(
        "used_fallback", ~F.coalesce(is_valid, F.lit(False))
    ).select(
        "fetch_id",
        "used_fallback",
        F.when(used_fallback, fallback.number)
        .otherwise(response["number"])
        .alias("number"),
        F.posexplode(
            F.when(used_fallback, fallback_people.cast(_PEOPLE_SCHEMA)).otherwise(
                response["people"].cast(_PEOPLE_SCHEMA)
            )
        ).alias("position", "person"),
    )
    message = F.concat(
        "person.name",
        F.lit(" is currently in space flying on the "),
        "person.craft",
        F.lit(f"! {greeting}"),
    )
    return exploded.select(
        "fetch_id",
        (F.col("position") + 1).alias("person_index"),
        "number",
        "person.name",
        "person.craft",
        message.alias("message"),
        "used_fallback",
    )


def _is_person(person: Column) -> Column:
    return (
        person.isNotNull()
        & _is_text_or_null(person["name"])
        & _is_text_or_null(person["craft"])
    )


def _is_text_or_null(value: Column) -> Column:
    return value.isNull() | F.schema_of_variant(value).isin("STRING", "VOID")


def flatten_payloads(
    spark: SparkSession,
    location: str,
    fallback: Crew = STANDBY_CREW,
    greeting: str = DEFAULT_GREETING,
) -> DataFrame:
    """Flatten the stored API responses to one row per person, with a greeting message."""
    return explode_people(
        SourceReader(spark, location).read(CREW_PAYLOADS), fallback, greeting
    )
