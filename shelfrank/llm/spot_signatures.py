"""Fingerprints of texts that survive edits around the main text.

SpotSigs: common words such as "the" occur all through running text but hardly in menus,
lists and headings.  Each is an anchor, and the next content words after it form a chain;
a text's fingerprint is the set of its chains.  Sets are partitioned by their length, since
sets of very different length cannot be alike, and only sets in partitions near each other
are compared, by their Jaccard similarity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "auf das dem den der des die ein eine im ist mit nicht sich und von zu "
    "au dans du est et la le les par pas pour que qui sur un une "
    "como con de del el en es las los no por se su y"
).split()

# Partitions double in length; sets more than so many apart have a similarity under 1/16.
NEAR_PARTITIONS = 4

_ANCHOR_RUN = r"(?: (?:" + "|".join(ANCHORS) + r")(?= ))++"
_CHAIN = r"\|(?=( [^ |]++(?: \|)?+ [^ |]++))"


def signatures(text: Column) -> Column:
    """Sorted set of 32-bit hashes of the text's chains of two content words.

    A text without a chain has one signature, of its words or, without words, of the text
    as it is; null counts as the empty text.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    chains = F.regexp_extract_all(F.regexp_replace(words, _ANCHOR_RUN, " |"), F.lit(_CHAIN), F.lit(1))
    whole = F.when(F.trim(words) == "", text).otherwise(F.trim(words))
    found = F.when(F.size(chains) > 0, chains).otherwise(F.array(whole))
    return F.array_sort(F.array_distinct(F.transform(found, lambda c: F.hash(F.replace(c, F.lit(" |"), F.lit(""))))))


def fingerprint(signed: Column) -> Column:
    """Signatures as text: numbers with commas between them."""
    return F.concat_ws(",", signed.cast("array<string>"))


def length_partition(signed: Column) -> Column:
    return F.floor(F.log2(F.size(signed).cast("double")))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two signature sets; 0 where their length partitions are too far apart."""
    shared = F.size(F.array_intersect(a, b))
    near = F.abs(length_partition(a) - length_partition(b)) <= NEAR_PARTITIONS
    return F.when(near, shared / (F.size(a) + F.size(b) - shared)).otherwise(0.0)
