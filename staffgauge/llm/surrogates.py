"""Pseudonymize personal data (PII) with realistic surrogates, consistently across a corpus.

Each entity maps to one surrogate regardless of where it appears or how it is formatted, which
preserves coreference. Distinct entities never share a surrogate, and no surrogate matches a real
entity in the corpus. Initials and birth dates are exempt from that last rule: they are permuted
among themselves.

Detection also uses corpus-wide evidence. A full name confirmed as a person's in one text is
replaced in all texts, and a given name's gender is decided by majority vote over its titles.

Almost every fixed-format entity can use its first candidate, which any task can derive from the
key. Only names and the few entities with collisions therefore need joining back to the documents.
"""

from collections.abc import Callable
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    expr,
    inline,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from staffgauge.functions.expressions import aliased_columns, is_in
from staffgauge.llm.batches import broadcast_factory, text_udf
from staffgauge.llm.entities import EntityDetector, Mention
from staffgauge.llm.forgery import ATTEMPTS_PER_LENGTH, SurrogateGenerator, match_format
from staffgauge.llm.frames import (
    expand_struct,
    broadcast_if_small,
    temp_column_name,
    prepare_for_join,
)
from staffgauge.llm.names import FAMILY, GIVEN, GIVEN_NAMES, NameLists
from staffgauge.storage import materialize

_MAX_ATTEMPTS = 16 * ATTEMPTS_PER_LENGTH
_ATTEMPTS_PER_PASS = 8

_ENTITY_KEYS = ["kind", "value"]
_NAME_KINDS = (GIVEN, FAMILY)
_ENTITIES_SCHEMA = """ARRAY<STRUCT<
    kind: STRING, value: STRING, gender: STRING, person: STRING, is_certain: BOOLEAN
>>"""
_ROW_KEY = "xxhash64(doc_id, text)"
_REWRITTEN_SCHEMA = "STRUCT<text: STRING, surrogates: ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>>"


def replace_personal_data(
    documents: DataFrame, key: bytes, given_names: NameLists = GIVEN_NAMES
) -> DataFrame:
    """Replace personal data in ``text`` and add a ``surrogates`` column of replacement spans.

    Each span has a ``kind`` and its ``start`` and ``end`` in the rewritten text, as zero-based
    code point offsets.

    Keep ``key`` secret: anyone who has it can verify guesses of the original values. Surrogate
    given names come from ``given_names``, which lists at least two names per script and gender.
    Synthetic names are generated once a list is exhausted.

    All rows are preserved, including those with a null id, and duplicate rows get identical texts.
    Texts without personal data are unchanged, and null texts stay null. Texts are searched in full
    regardless of length, and empty input produces empty output. Other columns are preserved,
    except an existing ``surrogates`` column.
    """
    all_names = [name for names in given_names.values() for name in set(names)]
    if len(all_names) > len(set(all_names)) or any(
        len(set(n)) < 2 for n in given_names.values()
    ):
        raise ValueError(
            "Each list needs two given names, and a name may be in one list only"
        )
    if not key:
        raise ValueError("Surrogates need a key")
    get_detector = broadcast_factory(
        documents.sparkSession, EntityDetector, dict(given_names)
    )
    generator = SurrogateGenerator(key, given_names)

    mentions = _filter_confirmed_entities(
        materialize(_extract_entities(documents, get_detector))
    )
    majority = "sign(count_if(gender = 'female') - count_if(gender = 'male'))"
    gender = aliased_columns(
        gender=f"CASE {majority} WHEN 1 THEN 'female' WHEN -1 THEN 'male' END"
    )
    assignments = assign_surrogates(
        mentions.groupBy(_ENTITY_KEYS).agg(*gender), generator
    )
    lookup = assignments.where(f"attempt > 0 OR {is_in('kind', _NAME_KINDS)}")
    matched_mentions = materialize(
        mentions.join(prepare_for_join(lookup), _ENTITY_KEYS)
    )
    row_key_col = temp_column_name()
    lookup_col = temp_column_name()
    output_col = temp_column_name()
    row_lookups = matched_mentions.groupBy(col("row").alias(row_key_col)).agg(
        collect_set(array(*_ENTITY_KEYS, "surrogate")).alias(lookup_col)
    )
    row_lookups = broadcast_if_small(row_lookups, matched_mentions.count())

    joined = documents.join(row_lookups, expr(f"{_ROW_KEY} = {row_key_col}"), "left")
    rewritten = joined.withColumn(
        output_col, _make_rewrite_udf(get_detector, generator)("text", lookup_col)
    )
    fields = aliased_columns(
        text=f"coalesce({output_col}.text, text)", surrogates=f"{output_col}.surrogates"
    )
    return expand_struct(rewritten, struct(*fields)).drop(
        row_key_col, lookup_col, output_col
    )


def assign_surrogates(entities: DataFrame, generator: SurrogateGenerator) -> DataFrame:
    """Assign each entity a unique ``surrogate`` and record the ``attempt`` that produced it.

    ``entities`` has one row per distinct (``kind``, ``value``), with its ``gender`` if known.

    Each entity proposes its first candidate that is neither a real value nor already assigned.
    Collisions are resolved in favour of the smallest value, and the other entities retry with
    later candidates.
    """

    @arrow_udf("STRING")
    def generate_candidates(
        kind: pa.Array, value: pa.Array, gender: pa.Array, attempt: pa.Array
    ) -> pa.Array:
        columns = (column.to_pylist() for column in (kind, value, gender, attempt))
        return pa.array(map(generator.candidate, *columns), pa.string())

    pending = materialize(entities.select(*_ENTITY_KEYS, "gender"))
    reserved = pending.selectExpr("kind", "value AS surrogate")
    assigned_dfs = []
    for last_attempt in range(0, _MAX_ATTEMPTS, _ATTEMPTS_PER_PASS):
        attempt_expr = f"explode(sequence({max(0, last_attempt - _ATTEMPTS_PER_PASS + 1)}, {last_attempt})) AS attempt"
        attempts = pending.selectExpr("*", attempt_expr)
        candidates = attempts.withColumn(
            "surrogate", generate_candidates.asNondeterministic()(*attempts.columns)
        )
        available = candidates.join(
            reserved, ["kind", "surrogate"], "left_anti"
        ).groupBy(*_ENTITY_KEYS)
        proposals = available.agg(
            *aliased_columns(
                surrogate="min_by(surrogate, attempt)", attempt="min(attempt)"
            )
        )
        assigned = proposals.groupBy("kind", "surrogate").agg(
            *aliased_columns(attempt="min_by(attempt, value)", value="min(value)")
        )
        assigned_dfs.append(materialize(assigned))
        pending = materialize(pending.join(assigned_dfs[-1], _ENTITY_KEYS, "left_anti"))
        if not pending.count():
            return reduce(DataFrame.union, assigned_dfs).select(
                *_ENTITY_KEYS, "surrogate", "attempt"
            )
        reserved = reserved.union(assigned_dfs[-1].select("kind", "surrogate"))
    raise RuntimeError(
        f"No unused surrogates are left of the kind {pending.first().kind}"
    )


def _extract_entities(
    documents: DataFrame, get_detector: Callable[[], EntityDetector]
) -> DataFrame:
    """Extract the entities that could collide, keyed by a hash of their source row."""
    arrow_type = to_arrow_type(DataType.fromDDL(_ENTITIES_SCHEMA))

    def find_entities(texts: pa.Array) -> pa.Array:
        rows = [None] * len(texts)
        for row_index, text, kinds in get_detector().hinted(texts):
            rows[row_index] = list(get_detector().entities(text, kinds))
        return pa.array(rows, arrow_type)

    entities = text_udf(find_entities, _ENTITIES_SCHEMA)("text")
    return documents.select(expr(f"{_ROW_KEY} AS row"), inline(entities))


def _filter_confirmed_entities(entities: DataFrame) -> DataFrame:
    """Keep confirmed entities, plus the parts of candidate names that any text confirms."""
    confirmed = entities.where("is_certain")
    people = prepare_for_join(confirmed.select("person").dropna().distinct())
    return confirmed.unionByName(
        entities.where("NOT is_certain").join(people, "person", "left_semi")
    )


def _make_rewrite_udf(
    get_detector: Callable[[], EntityDetector], generator: SurrogateGenerator
) -> Callable:
    """Build a UDF that returns the rewritten text (null if unchanged) and its surrogate spans."""
    arrow_type = to_arrow_type(DataType.fromDDL(_REWRITTEN_SCHEMA))

    def rewrite(texts: pa.Array, lookups: pa.Array) -> pa.Array:
        rows = [(None, [])] * len(texts)
        for row_index, text, kinds in get_detector().hinted(texts):
            assignments = sorted(lookups[row_index].as_py() or ())
            surrogates = {
                (kind, value): surrogate for kind, value, surrogate in assignments
            }
            name_kinds = {
                value: kind for kind, value in surrogates if kind in _NAME_KINDS
            }
            if mentions := get_detector().mentions(text, kinds, name_kinds):
                entities = {(mention.kind, mention.value) for mention in mentions}
                surrogates |= {
                    entity: generator.candidate(*entity)
                    for entity in entities - surrogates.keys()
                }
                rows[row_index] = _replace_mentions(text, mentions, surrogates)
        return pa.array(rows, arrow_type)

    return text_udf(rewrite, _REWRITTEN_SCHEMA).asNondeterministic()


def _replace_mentions(
    text: str, mentions: list[Mention], surrogates: dict
) -> tuple[str, list[tuple]]:
    segments, spans, prev_end, shift = [], [], 0, 0
    for start, end, kind, value in mentions:
        surrogate = match_format(text[start:end], kind, surrogates[kind, value])
        segments += [text[prev_end:start], surrogate]
        spans.append((kind, start + shift, start + shift + len(surrogate)))
        prev_end = end
        shift = shift + len(surrogate) - (end - start)
    return "".join(segments) + text[prev_end:], spans
