"""Grouping person rows that describe the same human.

An email address and a phone number are strong evidence, and so is a name; any two of them link two rows.  A name
with the same street address links them as well, a name and a postcode alone do not.  Next to an email or phone, names
agree if dropping at most one letter from each makes them equal, so "Katherine" meets "Catherine".

The few persons who share a contact are compared with each other where they meet, so each contact is shuffled once and
not once per spelling.  The persons of a crowded contact, and those of one home, meet by keys instead: a key links every
person who has it to the smallest person id with it, one edge per person and key, never all pairs of a crowd.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpdesk.functions.text import trimmed
from corpdesk.operators.components import connected_components
from corpdesk.sources.tables import as_database

# Accented lower-case letters and the letters they are compared as.
ACCENTED, PLAIN = "àáâãäåçèéêëìíîïñòóôõöùúûüýÿ", "aaaaaaceeeeiiiinooooouuuuyy"


def plain_name(name: Column) -> Column:
    """The name's words in plain lower-case letters, without initials; as it is if it has only those."""
    words = F.split(F.translate(F.lower(trimmed(name)), ACCENTED, PLAIN), r"[\s.,]+")
    known = F.filter(words, lambda w: w != "")
    full = F.filter(known, lambda w: F.length(w) > 1)
    return F.array_join(F.when(F.size(full) > 0, full).otherwise(known), " ")


def in_order(name: Column) -> Column:
    """The name with its words in alphabetical order."""
    return F.array_join(F.array_sort(F.split(name, " ")), " ")


def spellings(name: Column) -> Column:
    """The name, what is left of it without one of its letters, and the name with its words in order.

    Two names that are one edit apart have one of these in common.
    """
    dropped = F.transform(F.sequence(F.lit(1), F.length(name)), lambda at: F.concat(F.substring(name, F.lit(1), at - 1), F.substring(name, at + 1, F.length(name))))
    return F.array_distinct(F.concat(F.array(name, in_order(name)), dropped))


def described(person: DataFrame) -> DataFrame:
    """What is compared of each person: name, email, phones, street and postcode, each in one form.

    Phone numbers count whole, without punctuation and a leading 1 of eleven digits.
    Postcodes count whole, without the four-digit extension of a ZIP code.
    """
    postcode = F.regexp_replace(F.upper(trimmed("zipcode")), r"^([0-9]{5})-[0-9]{4}$", "$1")
    digits = F.transform("phone_numbers", lambda p: F.regexp_replace(F.regexp_replace(p, "[^0-9]", ""), "^1([0-9]{10})$", "$1"))
    return person.select(
        "person_id", plain_name(F.col("name")).alias("name"), F.lower(trimmed("email")).alias("email"), postcode.alias("postcode"),
        F.translate(F.lower(trimmed("address1")), ACCENTED, PLAIN).alias("street"),
        F.coalesce(F.array_distinct(F.filter(digits, lambda d: d != "")), F.array().cast("array<string>")).alias("phones"),
    )


def contacts_of(people: DataFrame) -> DataFrame:
    """(contact, person_id, name, phones): one row per person and email or phone; next to an email, phones are evidence too."""
    by_email = people.where(F.col("email").contains("@")).select(F.concat_ws("|", F.lit("e"), "email").alias("contact"), "person_id", "name", "phones")
    by_phone = people.select(F.explode("phones").alias("digits"), "person_id", "name").select(
        F.concat_ws("|", F.lit("p"), "digits").alias("contact"), "person_id", "name", F.array().cast("array<string>").alias("phones")
    )
    return by_email.unionByName(by_phone)


def crowded_contacts(contacts: DataFrame, most: int) -> DataFrame:
    """The contacts that more than ``most`` rows have."""
    return contacts.groupBy("contact").agg(F.count("*").alias("n")).where(F.col("n") > most).select("contact")


def agreeing_pairs(contacts: DataFrame, most: int) -> DataFrame:
    """(person_id, anchor): persons who share a contact of at most ``most`` rows, and a phone or a name besides."""
    few = contacts.join(crowded_contacts(contacts, most), "contact", "left_anti")
    groups = few.groupBy("contact").agg(F.collect_list(F.struct("person_id", "name", "phones")).alias("members")).where("size(members) > 1")
    known = groups.select(F.transform("members", lambda m: m.withField("ordered", in_order(m["name"]))).alias("members"))
    pairs = known.select("members", F.posexplode("members").alias("at", "x")).select(
        "x", F.explode(F.slice("members", F.col("at") + 2, F.size("members"))).alias("y")
    )
    # Names with a spelling in common are at most this far apart, which is quicker to tell than to list their spellings.
    near = F.expr("""x.name <> '' and y.name <> '' and abs(length(x.name) - length(y.name)) <= 1 and (levenshtein(x.name, y.name, 2) >= 0
        or x.ordered = y.ordered or levenshtein(x.ordered, y.name, 1) >= 0 or levenshtein(x.name, y.ordered, 1) >= 0)""")
    named = near & F.arrays_overlap(spellings(F.col("x.name")), spellings(F.col("y.name")))
    agreed = pairs.where(F.col("x.person_id") != F.col("y.person_id")).where(F.arrays_overlap("x.phones", "y.phones") | named)
    return agreed.select(F.greatest("x.person_id", "y.person_id").alias("person_id"), F.least("x.person_id", "y.person_id").alias("anchor"))


def blocking_keys(people: DataFrame, contacts: DataFrame, most: int) -> DataFrame:
    """(person_id, key): pieces of evidence that together are enough, for homes and for contacts of more than ``most`` rows."""
    spelled = F.when(F.col("name") != "", spellings(F.col("name"))).otherwise(F.array().cast("array<string>"))
    # No plain name holds a full stop, so a phone never equals a spelling.
    evidence = F.concat(spelled, F.transform("phones", lambda d: F.concat(F.lit("."), d)))
    crowds = contacts.join(crowded_contacts(contacts, most), "contact", "left_semi").select("person_id", "contact", F.explode(evidence).alias("evidence"))
    home = people.where(F.expr("name <> '' and street <> ''") & F.col("postcode").rlike("[0-9]")).select(
        "person_id", F.concat_ws("|", F.lit("a"), in_order(F.col("name")), "street", "postcode").alias("key")
    )
    return crowds.select("person_id", F.concat_ws("|", "contact", "evidence").alias("key")).unionByName(home)


def star_edges(keys: DataFrame) -> DataFrame:
    """(person_id, anchor): each keyed person linked to the smallest id sharing the key."""
    anchors = keys.groupBy("key").agg(F.min("person_id").alias("anchor"))
    return keys.join(anchors, "key").where(F.col("person_id") != F.col("anchor")).select("person_id", "anchor").dropDuplicates()


def person_duplicate_resolution(spark: SparkSession, root, most: int = 64) -> DataFrame:
    """(person_id, cluster_id, cluster_size) for every person; cluster_id is the cluster's smallest id.

    The clusters are the same for any ``most``, the number of persons up to which those who share a contact are compared in pairs.
    """
    person = as_database(spark, root).table("person")
    people = described(person)
    contacts = contacts_of(people)
    links = agreeing_pairs(contacts, most).unionByName(star_edges(blocking_keys(people, contacts, most)))
    found = connected_components(links, "person_id", "anchor")
    clusters = person.select("person_id").distinct().join(found, F.col("person_id") == F.col("node"), "left").select(
        "person_id", F.coalesce("component", "person_id").alias("cluster_id")
    )
    sizes = clusters.groupBy("cluster_id").agg(F.count("*").alias("cluster_size"))
    return clusters.join(sizes, "cluster_id").select("person_id", "cluster_id", "cluster_size")
