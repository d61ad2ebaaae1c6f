"""Pseudonymise PII with keyed, format-preserving surrogates, using only Spark SQL.

An *entity* is a mention normalized by removing case and separators, so ``4111 1111`` and ``4111-1111`` are the same
entity. Each entity's surrogate is generated from a keyed hash, and regenerated if it collides with a real value in the
corpus or with another entity's surrogate. The mapping is therefore consistent and one-to-one, and one person's real
data is never used as another's surrogate.

Names are resolved across the whole corpus. A full name detected in any text is replaced in every text, and a given
name's gender is inferred by majority vote of the titles that precede it.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Sequence
from functools import reduce
from string import ascii_lowercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewarden.functions.columns import size_or_zero, named, coalesce_to_empty_array
from sitewarden.llm import entities
from sitewarden.llm.entities import (
    FEMALE,
    LATIN,
    LETTER_RANGES,
    MALE,
    SCRIPTS,
    SURNAME,
    Script,
)
from sitewarden.llm.tables import let, materialize_to_parquet
from sitewarden.operators.skew import join_aggregate

ALPHANUMERIC_PATTERN = r"[\p{L}\p{N}]"
NAME_KINDS = (FEMALE, MALE, SURNAME)

# After this many collisions a format is considered exhausted, and later candidates may be longer than the original.
FORMAT_PRESERVING_ATTEMPTS = 6
# After this many collisions a given name is synthesized instead of picked from the name list.
LISTED_NAME_ATTEMPTS = 3
MAX_ATTEMPTS = 64

SECRET_CONF_KEY = "spark.sitewarden.surrogate.secret"
INSECURE_DEFAULT_KEY = "not a secret"


def get_secret_key(spark: SparkSession) -> str:
    """Read ``SECRET_CONF_KEY`` from the session config. If unset, warn and fall back to a publicly known key."""
    secret_key = spark.conf.get(SECRET_CONF_KEY, None)
    if not secret_key:
        warnings.warn(
            f"{SECRET_CONF_KEY} is not set, so anyone can test guesses against the surrogates",
            stacklevel=2,
        )
    return secret_key or INSECURE_DEFAULT_KEY


def replace_personal_data(docs_df: DataFrame, secret_key: str) -> DataFrame:
    """Replace PII in ``text`` with surrogates, and add ``n_entities`` and ``entity_types`` describing the replacements.

    Covers e-mail, street, IP and MAC addresses, phone, card, social-security and bank-account numbers, secrets, and
    people named with a title, a common given name or an introduction such as "my name is", including later single-word
    or uppercase mentions. Names keep their gender and script; other values keep their format, case and script.
    A surrogate card number or IBAN passes its checksum if and only if the original did.

    Null, empty and PII-free texts are unchanged, and long texts are scanned in full. All rows are preserved, including
    duplicates, and no id column is required. Other columns pass through, but existing ``n_entities`` and
    ``entity_types`` columns are overwritten. The secret key never appears in a query plan.
    """
    if not secret_key:
        raise ValueError("surrogates need a key")
    docs_df = docs_df.drop("n_entities", "entity_types")
    may_have_pii = entities.may_have_entities(F.col("text"))
    candidate_docs_df = docs_df.where(may_have_pii).select(
        F.monotonically_increasing_id().alias("row_no"),
        F.struct("*").alias("row"),
        entities.extract_full_names(F.col("text")).alias("names"),
        entities.extract_titled_names(F.col("text")).alias("titled"),
    )
    candidate_docs_df = materialize_to_parquet(candidate_docs_df, "suspects")
    split_df = _with_corpus_name_matches(candidate_docs_df).withColumn(
        "pattern", entities.build_mention_pattern(F.col("names"))
    )
    split_df = split_df.select(
        "row_no",
        F.col("row").withField("text", F.lit("")).alias("rest"),
        F.split("row.text", F.col("pattern")).alias("gaps"),
        F.regexp_extract_all("row.text", F.col("pattern"), 0).alias("mentions"),
    )
    split_df = materialize_to_parquet(split_df, "mentions")

    joined_df = split_df.join(
        _build_replacements(split_df, _infer_genders(candidate_docs_df), secret_key),
        "row_no",
        "left",
    )
    new_text = F.array_join(
        F.zip_with(
            "gaps", coalesce_to_empty_array("replacements"), _concat_gap_and_replacement
        ),
        "",
    )
    rewritten_df = joined_df.select(
        *(
            new_text.alias(name) if name == "text" else F.col("rest")[name].alias(name)
            for name in docs_df.columns
        ),
        size_or_zero("replacements").alias("n_entities"),
        coalesce_to_empty_array("entity_types").alias("entity_types"),
    )
    unchanged_df = docs_df.where(~may_have_pii).select(
        *map(named, docs_df.columns), F.lit(0), F.array().cast("array<string>")
    )
    return rewritten_df.union(unchanged_df)


def assign_surrogates(entities_df: DataFrame, secret_key: str) -> DataFrame:
    """Assign each distinct entity in ``entities_df`` (kind, value) a unique ``surrogate`` that matches no real value.

    When candidates collide, the first entity ordered by kind and value wins. Only unassigned entities are retried.
    """
    pending_df = entities_df
    assigned_dfs = []
    keys_df = _derive_keys_by_kind(entities_df.sparkSession, secret_key)
    for attempt in range(MAX_ATTEMPTS):
        seed = F.sha2(F.concat_ws("\n", "key", "value", F.lit(attempt)), 256)
        surrogate = let(
            seed,
            lambda bound_seed: _SurrogateGenerator(bound_seed, attempt).surrogate(),
        )
        candidates_df = pending_df.join(F.broadcast(keys_df), "kind").select(
            "kind", "value", surrogate.alias("surrogate")
        )
        reserved_df = reduce(
            DataFrame.union,
            [df.select("surrogate") for df in assigned_dfs],
            entities_df.select("value"),
        )
        combined_df = candidates_df.unionByName(
            reserved_df.toDF("surrogate"), allowMissingColumns=True
        )
        # Reserved values have a null kind, which sorts first, so they outrank any colliding candidate.
        grouped_df = combined_df.groupBy("surrogate").agg(
            F.array_sort(F.collect_set(F.struct("kind", "value"))).alias("by")
        )
        ranked_df = grouped_df.select(
            "surrogate", F.posexplode("by").alias("rank", "entity")
        )
        attempt_df = materialize_to_parquet(
            ranked_df.select("entity.*", "surrogate", "rank").dropna(subset="kind"),
            "surrogates",
        )
        assigned_dfs.append(attempt_df.where(F.col("rank") == 0).drop("rank"))
        pending_df = attempt_df.where(F.col("rank") > 0).select("kind", "value")
        if pending_df.isEmpty():
            return reduce(DataFrame.union, assigned_dfs)
    raise RuntimeError(f"some entities found no free surrogate in {MAX_ATTEMPTS} draws")


def _derive_keys_by_kind(spark: SparkSession, secret_key: str) -> DataFrame:
    """Derive a key per entity kind. The optimiser folds this into a local relation, whose values plans do not show."""
    kinds = sorted(
        {
            *NAME_KINDS,
            *(entity_format.kind for entity_format in entities.ENTITY_FORMATS),
        }
    )
    kinds_df = spark.sql(
        f"VALUES {', '.join(f'({kind!r})' for kind in kinds)} AS kinds(kind)"
    )
    return kinds_df.withColumn(
        "key", F.sha2(F.concat_ws("\n", F.lit(secret_key), "kind"), 256)
    )


def _with_corpus_name_matches(candidate_docs_df: DataFrame) -> DataFrame:
    """Extend each text's ``names`` with its bigrams that match all or part of a name found anywhere in the corpus."""
    words = F.split("name", " ")
    bigrams = F.transform(
        words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
    )
    name_bigrams_df = (
        candidate_docs_df.select(F.explode("names").alias("name"))
        .select(F.explode(bigrams).alias("pair"))
        .distinct()
    )
    text_bigrams_df = candidate_docs_df.select(
        "row_no",
        F.explode(
            coalesce_to_empty_array(entities.extract_name_pairs(F.col("row.text")))
        ).alias("pair"),
    )
    matches_df = (
        join_aggregate(text_bigrams_df, name_bigrams_df, ["pair"])
        .groupBy("row_no")
        .agg(F.collect_list("pair").alias("recalled"))
    )
    joined_df = candidate_docs_df.join(
        materialize_to_parquet(matches_df, "recalled-names"), "row_no", "left"
    )
    return joined_df.withColumn(
        "names", F.concat("names", coalesce_to_empty_array("recalled"))
    )


def _infer_genders(candidate_docs_df: DataFrame) -> DataFrame:
    """Return the most frequent ``gender`` for each given name (``word``) after a title, breaking ties alphabetically."""
    return (
        candidate_docs_df.select(F.inline("titled"))
        .groupBy("word")
        .agg(F.mode("gender", deterministic=True).alias("gender"))
    )


def _build_replacements(
    split_df: DataFrame, genders_df: DataFrame, secret_key: str
) -> DataFrame:
    """Return the replacement strings, in mention order, and the entity types for each ``row_no`` with mentions."""
    kind = F.col("kind")
    body = F.col("body")
    surrogate = F.col("surrogate")
    normalized_value = F.when(kind == "ipv4", body).otherwise(
        F.regexp_replace(F.lower(body), r"[^\p{L}\p{N}]", "")
    )
    mentions_df = split_df.select(
        "row_no", F.posexplode("mentions").alias("place", "mention")
    )
    with_gender_df = join_aggregate(
        mentions_df.withColumn("word", F.lower("mention")), genders_df, ["word"], "left"
    )
    parsed_fields = F.inline(
        F.array(entities.parse_mention(F.col("mention"), F.col("gender")))
    )
    parsed_df = materialize_to_parquet(
        with_gender_df.select("row_no", "place", parsed_fields).withColumn(
            "value", normalized_value
        ),
        "parsed-mentions",
    )
    entities_df = materialize_to_parquet(
        parsed_df.select("kind", "value").distinct(), "entities"
    )

    new_body = (
        F.when(kind == "ipv4", surrogate)
        .when(kind.isin(*NAME_KINDS) & (body == F.upper(body)), F.upper(surrogate))
        .when(kind.isin(*NAME_KINDS), F.initcap(surrogate))
        .otherwise(_apply_original_format(body, surrogate))
    )
    replacement = F.struct("place", F.concat("lead", new_body, "tail").alias("text"))
    return (
        parsed_df.join(assign_surrogates(entities_df, secret_key), ["kind", "value"])
        .groupBy("row_no")
        .agg(
            F.sort_array(F.collect_list(replacement))["text"].alias("replacements"),
            F.sort_array(F.collect_set("kind")).alias("entity_types"),
        )
    )


def _apply_original_format(original: Column, surrogate: Column) -> Column:
    """Apply the letter case and separators of ``original`` to ``surrogate``."""
    cased_chars = F.zip_with(
        F.regexp_extract_all(original, F.lit(ALPHANUMERIC_PATTERN), 0),
        F.split(surrogate, ""),
        lambda old, new: F.when(old != F.lower(old), F.upper(new)).otherwise(new),
    )
    return F.array_join(
        F.zip_with(
            F.split(original, ALPHANUMERIC_PATTERN),
            cased_chars,
            _concat_gap_and_replacement,
        ),
        "",
    )


def _concat_gap_and_replacement(gap: Column, new: Column) -> Column:
    return F.concat_ws("", gap, new)


def _luhn_sum(number: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 0, digit)
            .otherwise(F.translate(digit, digits, "0246813579"))
            .cast("int")
        )

    return F.aggregate(
        F.transform(F.split(F.reverse(number), ""), luhn_term),
        F.lit(0),
        lambda acc, x: acc + x,
    )


def _iban_remainder(account: Column) -> Column:
    """Return the account's contribution to the IBAN mod-97 checksum, shifted past 4 country and 2 check digits."""

    def accumulate(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    return F.aggregate(F.split(account, ""), F.lit(0), accumulate) * 10**6 % 97


class _SurrogateGenerator:
    """Builds one attempt's candidate surrogate for the entity in the ``kind`` and ``value`` columns."""

    def __init__(self, seed: Column, attempt: int) -> None:
        self._seed, self._attempt = seed, attempt
        self._kind = F.col("kind")
        self._value = F.col("value")
        self._n_extra = max(attempt - FORMAT_PRESERVING_ATTEMPTS + 1, 0)

    def surrogate(self) -> Column:
        return (
            F.when(
                self._kind.isin(*NAME_KINDS), self._by_script(self._value, self._name)
            )
            .when(self._kind == "ipv4", self._address())
            .otherwise(let(self._same_shape(), self._with_checksum))
        )

    def _number(self, position: Column | int, n_choices: Column | int) -> Column:
        return F.pmod(F.xxhash64(self._seed, F.lit(position)), n_choices).cast("int")

    def _pick(self, position: Column | int, choices: Sequence[str]) -> Column:
        return F.split(F.lit(" ".join(choices)), " ")[
            self._number(position, len(choices))
        ]

    def _by_script(
        self, text: Column, build_expr: Callable[[Script], Column]
    ) -> Column:
        cases = [
            (text.rlike(rf"^\p{{Is{script.name}}}"), build_expr(script))
            for script in SCRIPTS
            if script is not LATIN
        ]
        return reduce(lambda acc, case: acc.when(*case), cases, F).otherwise(
            build_expr(LATIN)
        )

    def _same_shape(self) -> Column:
        def substitute_char(is_hex: Column, char: Column, position: Column) -> Column:
            vowel_case = F.when(
                char.isin(*LATIN.vowels), self._pick(position, LATIN.vowels)
            )
            new = F.when(char.rlike(r"\p{N}"), self._pick(position, digits))
            new = new.when(
                self._kind == "street",
                vowel_case.otherwise(self._pick(position, LATIN.consonants)),
            )
            new = new.when(is_hex, self._pick(position, "abcdef"))
            new = new.when(
                char.between("a", "z"), self._pick(position, ascii_lowercase)
            )
            for script, (first, last) in LETTER_RANGES.items():
                code_unit = F.unhex(
                    F.lpad(
                        F.hex(first + self._number(position, last - first + 1)), 4, "0"
                    )
                )
                new = new.when(
                    char.rlike(rf"\p{{Is{script}}}"), F.decode(code_unit, "UTF-16BE")
                )
            return new.otherwise(
                self._by_script(
                    char, lambda s: self._pick(position, s.consonants + s.vowels)
                )
            )

        new_chars = let(
            self._value.rlike("^[0-9a-f]+$"),
            lambda is_hex: F.transform(
                F.split(self._value, ""),
                lambda char, position: substitute_char(is_hex, char, position),
            ),
        )
        return F.concat_ws(
            "", new_chars, *(self._pick(-1 - n, digits) for n in range(self._n_extra))
        )

    def _with_checksum(self, candidate: Column) -> Column:
        payload = F.left(candidate, F.length(candidate) - 1)
        account = F.substr(candidate, F.lit(3))
        card = F.concat(
            payload,
            F.pmod(
                _luhn_sum(self._value) - _luhn_sum(F.concat(payload, F.lit("0"))), 10
            ),
        )
        remainder = F.left(self._value, F.lit(2)).cast("int") + _iban_remainder(
            F.substr(self._value, F.lit(3))
        )
        # IBAN check digits range from 02 to 98.
        iban = F.format_string(
            "%02d%s", 2 + F.pmod(remainder - _iban_remainder(account) - 2, 97), account
        )
        return (
            F.when(self._kind == "card", card)
            .when(self._kind == "iban", iban)
            .otherwise(candidate)
        )

    def _address(self) -> Column:
        def substitute_octet(octet: Column, position: Column) -> Column:
            if self._n_extra:
                return 1 + self._number(position, 254)
            lower_bound = F.pow(10, F.length(octet) - 1).cast("int")
            return lower_bound + self._number(
                position, F.least(10 * lower_bound, F.lit(255)) - lower_bound
            )

        return F.array_join(
            F.transform(F.split(self._value, r"\."), substitute_octet).cast(
                "array<string>"
            ),
            ".",
        )

    def _name(self, script: Script) -> Column:
        syllables = [
            consonant + vowel
            for consonant in script.consonants
            for vowel in script.vowels
        ]
        stem = F.concat(
            *(self._pick(n, syllables) for n in range(3 + self._attempt // 2))
        )

        def generate_name(kind: str) -> Column:
            synthetic_name = F.concat(stem, F.lit(script.endings[kind]))
            if kind == SURNAME or self._attempt >= LISTED_NAME_ATTEMPTS:
                return synthetic_name
            # Only listed names get a surrogate from the list, which bounds collisions per name by the list's size.
            listed_names = [name.lower() for name in script.given_names[kind]]
            return F.when(
                self._value.rlike(f"^(?:{'|'.join(listed_names)})$"),
                self._pick(0, listed_names),
            ).otherwise(synthetic_name)

        return reduce(
            lambda acc, kind: acc.when(self._kind == kind, generate_name(kind)),
            NAME_KINDS,
            F,
        )
