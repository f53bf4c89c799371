"""Jobs over learners, cohorts and their links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classlake.functions.course import accept_repeated_members, count_if, json_object, json_text, json_type, norm_text, trim_ws
from classlake.functions.text import nfc_squash
from classlake.operators.graph import follow_links, walk_up
from classlake.sources.tables import load


def learner_name_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logins and names normalised for matching and display (NFC, trimmed, single spaces)."""
    l = load(spark, data_dir, "learners").select("learner_id", "login", "full_name")
    n = l.select("learner_id", norm_text("login").alias("login_norm"), nfc_squash("full_name").alias("name_norm"))
    words = F.split("name_norm", " ")
    initials = F.array_join(F.transform(words, lambda w: F.upper(F.substring(w, 1, 1))), "")
    return n.select("learner_id", "login_norm", "name_norm",
                    F.when(F.col("name_norm").isNotNull(), initials).alias("initials"),
                    F.char_length("name_norm").cast("int").alias("name_chars"))


def _profiles(spark, data_dir):
    """Learners with a profile, parsed as a JSON variant; ``valid`` when it is a JSON object."""
    accept_repeated_members(spark)
    l = load(spark, data_dir, "learners").filter(F.col("profile").isNotNull()).select("learner_id", "profile")
    v, is_object = json_object("profile")
    return l.select("learner_id", v.alias("v"), is_object.alias("valid"))


def _langs():
    return F.try_variant_get("v", "$.langs", "array<variant>")


def learner_profile_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """City, time zone, remote flag and language count from each JSON profile.

    A profile that is not a JSON object gives ``valid`` false and NULL fields;
    members of another type than expected give NULL.
    """
    p = _profiles(spark, data_dir)
    v = F.col("valid")
    langs = _langs()
    return p.select("learner_id", "valid",
                    F.when(v, json_text(F.col("v"), "city")).alias("city"),
                    F.when(v, json_text(F.col("v"), "tz")).alias("tz"),
                    F.when(v & (json_type(F.col("v"), "remote") == "BOOLEAN"),
                           F.try_variant_get("v", "$.remote", "boolean")).alias("remote"),
                    F.when(v & langs.isNotNull(), F.size(langs)).cast("int").alias("n_langs"))


def profile_languages_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per language listed in a valid profile, with its 1-based position."""
    p = _profiles(spark, data_dir).filter("valid")
    texts = F.transform(_langs(), lambda e: F.try_variant_get(e, "$", "string"))
    return p.select("learner_id", F.posexplode(texts).alias("pos", "lang")).select(
        "learner_id", (F.col("pos") + 1).cast("int").alias("position"), "lang")


def cohort_roster_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON document per cohort listing its learners by id, nulls kept."""
    l = load(spark, data_dir, "learners").filter(F.col("cohort_id").isNotNull())
    g = l.groupBy("cohort_id").agg(F.array_sort(F.collect_list(
        F.struct(F.col("learner_id").alias("id"), "login", "email"))).alias("learners"))
    doc = F.to_json(F.struct("cohort_id", "learners"), {"ignoreNullFields": "false"})
    return g.select("cohort_id", doc.alias("doc"))


def mentor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each mentored learner with the mentor's login and whether both share a cohort."""
    l = load(spark, data_dir, "learners").select("learner_id", "login", "mentor_id", "cohort_id")
    m = l.select(F.col("learner_id").alias("mentor_id"), F.col("login").alias("mentor_login"),
                 F.col("cohort_id").alias("mentor_cohort"), F.lit(True).alias("known"))
    j = l.filter(F.col("mentor_id").isNotNull()).join(m, "mentor_id", "left")
    return j.select("learner_id", "login", "mentor_id", "mentor_login",
                    (F.col("cohort_id") == F.col("mentor_cohort")).alias("same_cohort"))


def cohort_permission_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined permission bits of each cohort's learners (bool and bitwise folds)."""
    l = load(spark, data_dir, "learners")
    m = F.col("perm_mask")
    return l.groupBy("cohort_id").agg(
        F.count(F.lit(1)).alias("learners"),
        F.bool_or((m.bitwiseAND(F.lit(8))) != 0).alias("any_admin"),
        F.bool_and((m.bitwiseAND(F.lit(2))) != 0).alias("all_write"),
        F.bit_or(m).alias("mask_or"), F.bit_and(m).alias("mask_and"), F.bit_xor(m).alias("mask_xor"))


def cohort_hierarchy_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cohort's root, depth and full path of names, with loops flagged."""
    c = load(spark, data_dir, "cohorts").select("cohort_id", "parent_id", trim_ws("name").alias("name"))
    w = walk_up(c, "cohort_id", "parent_id", "name")
    return w.select(F.col("node").alias("cohort_id"), F.col("root").alias("root_id"),
                    F.col("depth").cast("int"), F.array_join(F.reverse("labels"), " / ").alias("path"),
                    "in_loop")


def mentor_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each mentored learner's top mentor, chain length and whether the chain loops."""
    l = load(spark, data_dir, "learners").select(F.col("learner_id").alias("node"), F.col("mentor_id").alias("next"))
    r = follow_links(l)
    return r.select(F.col("node").alias("learner_id"), F.col("last").alias("top_mentor"),
                    F.col("steps").cast("int").alias("chain_length"), "in_loop")


def cohort_term_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sibling cohorts whose half-open terms [starts_on, ends_on) share at least one day."""
    c = load(spark, data_dir, "cohorts").filter(F.col("parent_id").isNotNull()).filter(
        F.col("starts_on").isNull() | F.col("ends_on").isNull() | (F.col("ends_on") > F.col("starts_on")))
    a = c.select(F.col("cohort_id").alias("cohort_a"), "parent_id",
                 F.col("starts_on").alias("sa"), F.col("ends_on").alias("ea"))
    b = c.select(F.col("cohort_id").alias("cohort_b"), "parent_id",
                 F.col("starts_on").alias("sb"), F.col("ends_on").alias("eb"))
    j = a.join(b, "parent_id").filter(F.col("cohort_a") < F.col("cohort_b"))
    lo = F.greatest("sa", "sb")
    hi = F.least("ea", "eb")
    j = j.filter(lo.isNull() | hi.isNull() | (lo < hi))
    return j.select("cohort_a", "cohort_b", F.datediff(hi, lo).cast("int").alias("overlap_days"))


# Row rules of the learners table, in report order.
LEARNER_RULES = ["login_trimmed", "name_present", "left_after_enrolled", "perm_mask_range", "email_shape"]


def learner_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of learners breaking each CHECK-style rule; a NULL rule result passes."""
    l = load(spark, data_dir, "learners")
    rules = {
        "login_trimmed": F.col("login") == trim_ws("login"),
        "name_present": F.col("full_name").isNotNull(),
        "left_after_enrolled": F.col("left_at") >= F.col("enrolled_at"),
        "perm_mask_range": F.col("perm_mask").between(0, 15),
        "email_shape": F.col("email").rlike(r"^[^@]+@[^@]+$"),
    }
    counts = l.agg(*[count_if(~F.coalesce(rules[r], F.lit(True))).alias(r) for r in LEARNER_RULES])
    stack = ", ".join(f"'{r}', `{r}`" for r in LEARNER_RULES)
    return counts.select(F.expr(f"stack({len(LEARNER_RULES)}, {stack}) AS (rule, violations)"))


def learner_touchpoints_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every learner id seen in course activity, with the number of activity tables it appears in."""
    parts = None
    for i, t in enumerate(["db_sessions", "scripts", "grades", "grade_changes"]):
        d = load(spark, data_dir, t).select("learner_id").distinct().withColumn("src", F.lit(i))
        parts = d if parts is None else parts.unionByName(d)
    return parts.filter(F.col("learner_id").isNotNull()).groupBy("learner_id") \
        .agg(F.count_distinct("src").cast("int").alias("sources"))
