"""Audits of the log: producer skew, retries, late rows, people per country, schema drift.

All of them are aggregations with map-side partial aggregation or bounded windows. Where a
per-partition order matters (late rows), offsets are cut into buckets first so that no task
sorts more than one bucket, however many rows one log partition holds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.functions.payload import decode_payload, is_json, is_json_object_text, parse_envelope
from feedloom.operators.records import people, people_in
from feedloom.people import INT_PATHS_INT_POSTCODE, STRUCT_PATHS, declared_keys

OFFSET_BUCKET = 1 << 14


def partition_offsets(log: DataFrame) -> DataFrame:
    """Per (topic, partition): messages, offset range, next offset to resume from, time range."""
    return log.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        (F.max("offset") + 1).alias("next_offset"),
        F.min("timestamp").alias("min_time"),
        F.max("timestamp").alias("max_time"),
    )


def late_messages(log: DataFrame, bucket_offsets: int = OFFSET_BUCKET) -> DataFrame:
    """Rows whose time is earlier than the latest time at a lower offset of the same partition.

    The running maximum is computed in two levels: the maximum of every earlier bucket of
    offsets (a small table), then a running maximum inside each bucket.
    """
    keys = ["topic", "partition", "_bucket"]
    rows = log.select("topic", "partition", "offset", "timestamp").withColumn(
        "_bucket", F.floor(F.col("offset") / F.lit(bucket_offsets))
    )
    per_bucket = rows.groupBy(*keys).agg(F.max("timestamp").alias("_bmax"))
    earlier = Window.partitionBy("topic", "partition").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_bucket.select(*keys, F.max("_bmax").over(earlier).alias("_prior"))
    inside = Window.partitionBy(*keys).orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.greatest(F.col("_prior"), F.max("timestamp").over(inside))
    out = rows.join(prior, keys).select("partition", "offset", "timestamp", ahead.alias("_ahead"))
    return out.where(F.col("timestamp") < F.col("_ahead")).select(
        "partition", "offset", "timestamp",
        (F.unix_micros("_ahead") - F.unix_micros("timestamp")).alias("behind_us"),
    )


def repeated_payloads(log: DataFrame) -> DataFrame:
    """Later copies of a payload, byte for byte, with the (partition, offset) of the first one.

    Payloads are grouped by their SHA-256, so only 32-byte keys are shuffled. The first copy per
    group comes from a partial aggregation, so one payload repeated a million times still
    collapses map-side; the join back to all rows is an equi-join on the digest.
    """
    rows = log.where(F.col("value").isNotNull()).select(
        "partition", "offset", F.sha2(F.col("value"), 256).alias("_digest")
    )
    first = rows.groupBy("_digest").agg(F.min(F.struct("partition", "offset")).alias("_first"), F.count("*").alias("_n"))
    first = first.where("_n > 1")
    return (
        rows.join(first, "_digest")
        .where(F.struct("partition", "offset") != F.col("_first"))
        .select("partition", "offset", F.col("_first.partition").alias("first_partition"),
                F.col("_first.offset").alias("first_offset"))
    )


def producer_volume(log: DataFrame) -> DataFrame:
    """Messages, people and share of messages per producer key (NULL keys form one group)."""
    env = parse_envelope(decode_payload("value"), person=T.StructType().add("gender", "string"))
    per_key = log.select("key", people_in(env["results"]).alias("_people")).groupBy("key").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("_people").cast("long").alias("people")
    )
    total = log.agg(F.count(F.lit(1)).alias("_total"))
    return per_key.crossJoin(F.broadcast(total)).select(
        F.col("key").cast("string").alias("producer"), "messages", "people",
        (F.col("messages") / F.col("_total")).alias("share"),
    )


def repeated_usernames(log: DataFrame) -> DataFrame:
    """Usernames held by more than one distinct login uuid, with the people holding them."""
    p = people(log).select(F.col("person.login.username").alias("username"), F.col("person.login.uuid").alias("uuid"))
    p = p.where(F.col("username").isNotNull() & F.col("uuid").isNotNull())
    return (
        p.groupBy("username")
        .agg(F.count(F.lit(1)).alias("people"), F.countDistinct("uuid").alias("distinct_uuids"))
        .where(F.col("distinct_uuids") > 1)
    )


def _country_people(log: DataFrame) -> DataFrame:
    return people(log).select(
        F.col("person.location.country").alias("country"),
        F.col("person.login.uuid").alias("uuid"),
        F.col("person.login.username").alias("username"),
    )


def people_per_country(log: DataFrame) -> DataFrame:
    """People and distinct login uuids per country value as given (NULL is one group)."""
    return _country_people(log).groupBy("country").agg(
        F.count(F.lit(1)).alias("people"), F.countDistinct("uuid").alias("distinct_uuids")
    )


def approx_distinct(col: str, lg_k: int) -> Column:
    """HLL sketch estimate of distinct non-NULL values; relative standard error about 1.04/2^(lg_k/2).

    The sketch is one compact binary buffer per group, merged map-side, so its cost per row
    does not grow with the precision asked for. Sketches ignore empty strings, so each value gets
    the same first character.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col(col)), lg_k)).cast("double")


def approx_distinct_usernames(log: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct usernames per country (standard error about 0.8%)."""
    return _country_people(log).groupBy("country").agg(approx_distinct("username", lg_k).alias("approx_usernames"))


def approx_distinct_people(log: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated distinct login uuids (standard error about 0.4%), with the exact count of such people."""
    p = people(log).select(F.col("person.login.uuid").alias("uuid")).where(F.col("uuid").isNotNull())
    return p.agg(approx_distinct("uuid", lg_k).alias("approx_uuids"), F.count(F.lit(1)).alias("people"))


QUANTILES = [0.5, 0.9, 0.99]


def payload_size_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate payload-size quantiles (rank error at most n/accuracy) and the exact maximum."""
    size = F.octet_length("value")
    row = log.where(F.col("value").isNotNull()).agg(
        F.percentile_approx(size, QUANTILES, accuracy).alias("_q"), F.max(size).alias("_max")
    )
    pairs = [F.struct(F.lit(q).alias("q"), F.col("_q")[i].alias("bytes")) for i, q in enumerate(QUANTILES)]
    pairs.append(F.struct(F.lit(1.0).alias("q"), F.col("_max").alias("bytes")))
    return row.select(F.explode(F.array(*pairs)).alias("r")).select(
        F.col("r.q").cast("double").alias("q"), F.col("r.bytes").cast("long").alias("bytes")
    )


def postcode_schema_diff(log: DataFrame) -> DataFrame:
    """People whose postcode differs between the text schema and the integer schema.

    Both parses read the postcode only, run on the same message row and are zipped by position, so
    no join is needed.
    """
    jv = decode_payload("value")
    as_text, as_int = (
        parse_envelope(jv, person=T.StructType().add("location", T.StructType().add("postcode", kind)))["results"]
        for kind in ("string", "integer")
    )
    zipped = F.arrays_zip(as_text.alias("t"), as_int.alias("i"))
    rows = log.select("partition", "offset", F.posexplode(zipped).alias("pos", "z")).select(
        "partition", "offset", "pos",
        F.col("z.t.location.postcode").alias("postcode_text"),
        F.col("z.i.location.postcode").alias("postcode_int"),
    )
    differ = (F.col("postcode_text").isNull() != F.col("postcode_int").isNull()) | (
        F.col("postcode_text") != F.col("postcode_int").cast("string")
    )
    return rows.where(differ)


def _variant_at(v: Column, path: str) -> Column:
    return F.try_variant_get(v, f"$.{path}", "variant")


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def _present(v: Column) -> Column:
    return v.isNotNull() & ~F.is_variant_null(v)


def flagged_people(log: DataFrame) -> DataFrame:
    """Fields the integer schema loses because the JSON value has the wrong type.

    One row per (person, path): a declared struct holding a non-object, or an int leaf holding
    anything but a 32-bit JSON integer. ``raw`` is the JSON text of the offending value.
    """
    jv = decode_payload("value")
    env = parse_envelope(jv, int_postcode=True)
    # Only the declared structs are read as they are, so repeated keys elsewhere in a message don't matter.
    structs = T.StructType([T.StructField(p, T.VariantType()) for p in STRUCT_PATHS if "." not in p])
    elems = parse_envelope(jv, person=structs)["results"]
    msgs = log.select("partition", "offset", env["results"].alias("_people"), elems.alias("_elems")).where(
        people_in(F.col("_people")) > 0
    )
    pairs = msgs.select("partition", "offset", F.posexplode(F.arrays_zip("_people", "_elems")).alias("pos", "z"))
    # A value that does not fit reads as NULL under the integer schema, so only people with a NULL
    # struct or int leaf need the slower look at their raw JSON.
    person = F.col("z._people")
    suspect = None
    for path in STRUCT_PATHS + INT_PATHS_INT_POSTCODE:
        c = person.getField(path.split(".")[0])
        for part in path.split(".")[1:]:
            c = c.getField(part)
        suspect = c.isNull() if suspect is None else (suspect | c.isNull())
    p = pairs.where(person.isNotNull() & suspect).select("partition", "offset", "pos", F.col("z._elems").alias("e"))

    def raw(path: str) -> Column:
        top, _, rest = path.partition(".")
        value = F.col("e").getField(top)
        return _variant_at(value, rest) if rest else value

    checks = []
    for path in STRUCT_PATHS:
        x = raw(path)
        checks.append(F.when(_present(x) & ~_is_object(x), F.struct(F.lit(path).alias("path"), F.to_json(x).alias("raw"))))
    for path in INT_PATHS_INT_POSTCODE:
        x = raw(path)
        fits = (F.schema_of_variant(x) == "BIGINT") & F.try_variant_get(x, "$", "int").isNotNull()
        checks.append(F.when(_present(x) & ~F.coalesce(fits, F.lit(False)), F.struct(F.lit(path).alias("path"), F.to_json(x).alias("raw"))))
    found = F.filter(F.array(*checks), lambda c: c.isNotNull())
    return p.select("partition", "offset", "pos", F.explode(found).alias("f")).select(
        "partition", "offset", "pos", "f.path", "f.raw"
    )


def _undeclared(keys: Column, declared: list[str], prefix: str, level: str) -> Column:
    """The keys of one object that are not declared, each once; none where ``keys`` is NULL."""
    names = F.array(*[F.lit(k) for k in declared])
    extra = F.filter(F.array_distinct(keys), lambda k: ~F.array_contains(names, k))
    found = F.transform(extra, lambda k: F.struct(F.lit(level).alias("level"), F.concat(F.lit(prefix), k).alias("field")))
    return F.coalesce(found, F.array())


def _variant_keys(obj: Column) -> Column:
    return F.map_keys(F.try_variant_get(obj, "$", "map<string,variant>"))


def _undeclared_in_variant(message: Column) -> Column:
    declared = declared_keys()

    def person_keys(e: Column) -> Column:
        parts = [_undeclared(_variant_keys(_variant_at(e, p) if p else e), declared[p], f"{p}." if p else "", "person") for p in ["", *STRUCT_PATHS]]
        return F.flatten(F.array(*parts))

    people = F.coalesce(F.try_variant_get(message, "$.results", "array<variant>"), F.array())
    envelope = _undeclared(_variant_keys(message), ["results"], "", "envelope")
    return F.concat(envelope, F.flatten(F.transform(people, person_keys)))


def _undeclared_in_text(text: Column) -> Column:
    """The same for a message that no variant can hold, as it repeats a key or is very large.

    Each declared struct is read as a map by a parse of its own. People are only found in an array of objects and nulls.
    """
    members = T.MapType(T.StringType(), T.StringType())
    found = [_undeclared(F.map_keys(F.from_json(text, members)), ["results"], "", "envelope")]
    for path, declared in declared_keys().items():
        parts = path.split(".") if path else []
        person = reduce(lambda kind, part: T.StructType().add(part, kind), reversed(parts), members)

        def keys(p: Column) -> Column:
            return _undeclared(F.map_keys(reduce(lambda c, name: c[name], parts, p)), declared, f"{path}." if path else "", "person")

        people = F.coalesce(parse_envelope(text, person=person)["results"], F.array())
        found.append(F.flatten(F.transform(people, keys)))
    return F.concat(*found)


def undeclared_fields(log: DataFrame) -> DataFrame:
    """Keys the declared schema does not know, per level, with messages and occurrences.

    Envelope keys other than ``results``; person keys outside the nine fields; keys a declared
    struct does not declare, by dotted path. Undeclared values are not descended. A key that one object
    repeats occurs once in it.
    """
    jv = decode_payload("value")
    msgs = log.select("topic", "partition", "offset", jv.alias("text"), F.try_parse_json(jv).alias("v")).where(is_json_object_text(jv))
    found = F.when(F.col("v").isNotNull(), _undeclared_in_variant(F.col("v"))).when(is_json(F.col("text")), _undeclared_in_text(F.col("text")))
    occ = msgs.select("topic", "partition", "offset", F.inline(found))
    per_msg = occ.groupBy("level", "field", "topic", "partition", "offset").agg(F.count(F.lit(1)).alias("_n"))
    return per_msg.groupBy("level", "field").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("_n").cast("long").alias("occurrences")
    )
