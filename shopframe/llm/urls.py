"""Judge page addresses by host and path rules and by a list of unwanted addresses."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A block is one 64-byte cache line of eight words; each address sets one bit in every word.
WORDS = 8
#: Largest filter that is sent to the executors. Longer lists let more addresses through to the join, which stays exact.
MAX_BLOCKS = 1 << 18
ADDRESSES_PER_BLOCK = 32

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url) -> tuple[F.Column, F.Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://`` or for null."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER), path


def canonical(url) -> F.Column:
    """The address without scheme, ``www.`` or ``m.``, query, fragment, ``.html`` and closing slash."""
    host, path = host_and_path(url)
    return F.concat(F.regexp_replace(host, r"^(www|m)\.", ""), F.regexp_replace(path, r"(\.html)?/*$", ""))


def rule_for(host, path, rules: list[tuple[str, str]]) -> F.Column:
    """Struct(rule, verdict) of the longest fitting rule, null if none fits.

    A rule reads ``host/path``. It fits its host and all subdomains where the address's
    path starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda x: (len(x[1]), x[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + start))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _block_and_bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash and, for every word, the bit it sets there."""
    x = hashes.view(np.uint64)
    block = (x >> np.uint64(32)) % np.uint64(blocks)
    picks = (x * np.uint64(0x9E3779B97F4A7C15))[:, None] >> (np.arange(WORDS, dtype=np.uint64) * np.uint64(6) + np.uint64(10))
    return block.astype(np.int64), np.uint64(1) << (picks & np.uint64(63))


def bloom_filter(listed: DataFrame) -> np.ndarray:
    """Blocked Bloom filter of the column ``address``, built on the executors: a row of words per block."""
    blocks = min(MAX_BLOCKS, max(1, -(-listed.count() // ADDRESSES_PER_BLOCK)))
    words = [f"w{i}" for i in range(WORDS)]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            block, bits = _block_and_bits(batch["h"].to_numpy(), blocks)
            yield pd.DataFrame(dict(zip(words, bits.view(np.int64).T, strict=True))).assign(block=block)

    rows = (
        listed.select(F.xxhash64("address").alias("h"))
        .mapInPandas(place, ", ".join(f"{w} long" for w in words) + ", block long")
        .groupBy("block")
        .agg(*(F.bit_or(w).alias(w) for w in words))
        .toPandas()
    )
    out = np.zeros((blocks, WORDS), np.uint64)
    if len(rows):
        out[rows["block"].to_numpy()] = rows[words].to_numpy(np.int64).view(np.uint64)
    return out


def judge_urls(pages: DataFrame, listed: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """page_id, host, path, rule and verdict of every page.

    Where no rule fits, an address is blocked if its canonical form is one of
    ``listed`` (column ``url``), else allowed. A Bloom filter clears nearly all
    unlisted addresses; only its possible hits are joined with the list, which removes
    its false positives. A null url, or one without ``://``, has an empty host and path
    and is allowed. An empty list blocks nothing; null and repeated entries do no harm.
    """
    spark = pages.sparkSession
    addresses = listed.select(canonical(F.col("url")).alias("address")).where("address != ''").distinct()
    shared = spark.sparkContext.broadcast(bloom_filter(addresses))

    @F.pandas_udf("boolean")
    def possible(hashes: pd.Series) -> pd.Series:
        block, bits = _block_and_bits(hashes.to_numpy(np.int64), len(shared.value))
        return pd.Series(((shared.value[block] & bits) == bits).all(1))

    host, path = host_and_path(F.col("url"))
    judged = (
        pages.select("page_id", host.alias("host"), path.alias("path"), canonical(F.col("url")).alias("address"))
        .withColumn("found", rule_for(F.col("host"), F.col("path"), rules))
        .withColumn("maybe", F.col("found").isNull() & possible(F.xxhash64("address")))
    )
    # Cleared rows get a key of their own, so that they spread evenly and match nothing.
    key = F.when(F.col("maybe"), F.col("address")).otherwise(F.concat(F.lit("/"), F.col("page_id").cast("string")))
    hits = addresses.select(F.col("address").alias("key"), F.lit("block").alias("hit"))
    return (
        judged.withColumn("key", F.coalesce(key, F.lit("/")))
        .join(hits, "key", "left")
        .select(
            "page_id", "host", "path", F.col("found.rule").alias("rule"),
            F.coalesce("found.verdict", "hit", F.lit("allow")).alias("verdict"),
        )
    )
