"""Allow and block lists for web addresses, behind a blocked Bloom filter.

A listed URL is a host and the beginning of a path.  It covers its host, all of
that host's subdomains, and every path that begins like its own.  An address is
therefore looked up as each end of its host with each beginning of its path.

A Bloom filter of the list sees all of these look-ups first.  It is a table of
blocks of 256 bits: one hash of a listed URL picks the block, another one eight
bits in it, so a look-up touches a single row.  What the filter lets through
goes to a hash join with the list itself, which removes false positives.

Everything runs on built-in functions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored

#: Listed URLs are looked up by at most so many labels of the host and characters of the path; the rest is compared after.
LABELS, CHARS = 16, 255
#: A host ends at the first slash, question mark or hash sign after "://", a path at the first of the other two.
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def url_host(url: str) -> Column:
    """The host with A-Z in lower case; empty for null and for text without "://"."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")))


def url_path(url: str) -> Column:
    """The path as written, without query and fragment; empty where there is none."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def labels(host: Column) -> Column:
    return F.char_length(host) - F.char_length(F.replace(host, F.lit("."), F.lit(""))) + 1


def host_end(host: Column, count: Column) -> Column:
    return F.call_function("substring_index", host, F.lit("."), -count)


def bloom_block(host: Column, path: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(host, path), F.lit(blocks))


def bloom_bits(host: Column, path: Column) -> list[Column]:
    """Two bits in each of the block's four words, as masks."""
    places = F.xxhash64(path, host, F.lit("bits"))
    bit = lambda k: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(places, 6 * k).bitwiseAND(63).cast("int"))
    return [bit(2 * k).bitwiseOR(bit(2 * k + 1)) for k in range(4)]


def bloom_filter(listed: DataFrame, blocks: int) -> DataFrame:
    """The filter of all (key_host, key_path) in `listed`: one row of four words for each block in use."""
    keys = F.col("key_host"), F.col("key_path")
    masks = [m.alias(f"word{k}") for k, m in enumerate(bloom_bits(*keys))]
    return listed.select(bloom_block(*keys, blocks).alias("block"), *masks).groupBy("block").agg(*(F.bit_or(f"word{k}").alias(f"word{k}") for k in range(4)))


def canonical_rules(rules: DataFrame) -> DataFrame:
    """`rules` (host, path, verdict) with hosts in lower case, each once, and the key that it is looked up by.

    A null path counts as empty, a null host lists nothing.  Of a URL that is
    listed both ways, "block" stays.
    """
    rules = rules.where("host is not null").select(
        lower_ascii(F.col("host")).alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"), F.col("verdict").alias("rule_verdict")
    )
    count = F.least(labels(F.col("rule_host")), F.lit(LABELS))
    return rules.groupBy("rule_host", "rule_path").agg(F.max("rule_verdict").alias("rule_verdict")).select(
        "*", host_end(F.col("rule_host"), count).alias("key_host"), F.substring("rule_path", 1, CHARS).alias("key_path")
    )


def judge_urls(
    pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", unlisted: str = "allow",
    bits_for_each: int = 16, broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Per row of `pages`: page_id, host, path, rule (the listed URL that decides, or null) and verdict.

    `rules` has host, path and verdict ("allow" or "block").  The longest listed
    URL that covers an address decides; of equally long ones that with the
    longer host.  Addresses that nothing covers get the verdict `unlisted`, and
    so do null ones and text without "://", whose host and path are empty.
    Repeated rows are judged alike.  The list may have any size: it and its
    filter are sent to all tasks only if they have at most `broadcast_bytes`,
    and are joined by a shuffle beyond that.
    """
    listed = stored(canonical_rules(rules), "rules")
    size = listed.agg(F.count("*").alias("n"), F.sum(F.octet_length("rule_host") + F.octet_length("rule_path")).alias("bytes")).first()
    blocks = max(1, -(-size.n * bits_for_each // 256))
    # At most LABELS x (CHARS + 1) pairs of a host's labels and a path's characters, each as one number.
    shape = labels(F.col("key_host")) * (CHARS + 1) + F.char_length("key_path")
    shapes = sorted(r.shape for r in listed.select(shape.alias("shape")).distinct().collect())

    places = pages.select(F.col(id_col).alias("page_id"), url_host(url_col).alias("host"), url_path(url_col).alias("path"))
    depth, chars = labels(F.col("host")), F.char_length("path")
    fits = lambda s: (F.floor(s / (CHARS + 1)) <= depth) & (s % (CHARS + 1) <= chars)
    asked = places.select("host", "path", F.explode(F.filter(F.lit(shapes).cast("array<int>"), fits)).alias("shape")).select(
        "host", "path",
        host_end(F.col("host"), F.floor(F.col("shape") / (CHARS + 1)).cast("int")).alias("key_host"),
        F.substring("path", F.lit(1), F.col("shape") % (CHARS + 1)).alias("key_path"),
    )
    keys = F.col("key_host"), F.col("key_path")

    bloom = bloom_filter(listed, blocks)
    bloom = F.broadcast(bloom) if blocks * 40 <= broadcast_bytes else bloom
    masks = bloom_bits(*keys)
    possible = asked.withColumn("block", bloom_block(*keys, blocks)).join(bloom, "block")
    for k, mask in enumerate(masks):
        possible = possible.where(F.col(f"word{k}").bitwiseAND(mask) == mask)

    exact = F.broadcast(listed) if 2 * (size.bytes or 0) + 64 * size.n <= broadcast_bytes else listed.hint("shuffle_hash")
    covers = (F.endswith(F.concat(F.lit("."), "host"), F.concat(F.lit("."), "rule_host"))) & F.startswith("path", F.col("rule_path"))
    rule = F.concat("rule_host", "rule_path")
    best = (
        possible.select("host", "path", *keys).join(exact, ["key_host", "key_path"]).where(covers)
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.char_length(rule), F.char_length("rule_host"), rule.alias("rule"), F.col("rule_verdict").alias("verdict"))).alias("best"))
    )
    return places.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(unlisted)).alias("verdict")
    )
