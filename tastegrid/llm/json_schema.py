"""JSON Schema validation as one Spark expression, with both the value and the schema taken from columns.

Spark expressions cannot recurse, so the value is traversed breadth-first. A node pairs a nested value with a
subschema. Nodes under ``anyOf``, ``oneOf``, ``not`` or ``contains`` get their own branch, where a violation fails
only that branch. Passing branches are counted after the traversal, from the innermost to the outermost.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_size,
    arrays_overlap,
    coalesce,
    concat,
    concat_ws,
    create_map,
    flatten,
    format_string,
    get,
    length,
    lit,
    map_contains_key,
    map_entries,
    map_filter,
    map_keys,
    map_values,
    map_zip_with,
    regexp_count,
    regexp_extract_all,
    regexp_like,
    replace,
    schema_of_variant,
    sequence,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    try_element_at,
    try_mod,
    try_parse_json,
    try_reflect,
    try_variant_get,
    when,
    xxhash64,
    zeroifnull,
)

# Validation keywords that are not implemented. They are reported as errors so that invalid values cannot pass silently.
UNSUPPORTED_KEYWORDS = (
    "$dynamicRef additionalItems dependencies dependentSchemas if maxContains minContains patternProperties "
    "unevaluatedItems unevaluatedProperties"
).split()

_OBJECT = "map<string,variant>"
_LIST = "array<variant>"
# A finding is a violation unless between ``least`` and ``most`` of its ``branches`` pass.
_FINDINGS_TYPE = "array<struct<branch:bigint,message:string,branches:array<bigint>,least:int,most:int>>"
# ``refs`` holds the references followed since the last descent into the value, for cycle detection.
_NODES_TYPE = "array<struct<path:string,value:variant,schema:variant,branch:bigint,refs:array<string>>>"
_ROOT_BRANCH = 0


def _try_cast_variant(variant: Column, data_type: str) -> Column:
    return try_variant_get(variant, "$", data_type)


def _match_keyword(keyword: Column, cases: Mapping[str, Column]) -> Column:
    """Build a CASE WHEN on ``keyword`` that defaults to null. Only the matching case is evaluated."""
    (name, result), *rest = cases.items()
    return reduce(
        lambda acc, case: acc.when(keyword == case[0], case[1]),
        rest,
        when(keyword == name, result),
    )


def _concat_arrays(arrays: Column) -> Column:
    return flatten(array_compact(arrays))


def _type_name(value: Column) -> Column:
    spark_type = schema_of_variant(value)
    return (
        when(_try_cast_variant(value, _OBJECT).isNotNull(), "object")
        .when(_try_cast_variant(value, _LIST).isNotNull(), "array")
        .when(spark_type == "STRING", "string")
        .when(spark_type == "BOOLEAN", "boolean")
        .when(spark_type == "VOID", "null")
        .when(_try_cast_variant(value, "double") % 1 == 0, "integer")
        .otherwise("number")
    )


def _resolve_node(node: Column) -> Column:
    """Add the value's JSON ``type`` and the schema's ``rules``, keyed by keyword, to a node."""
    false_schema_rules = when(
        ~_try_cast_variant(node.schema, "boolean"),
        create_map(lit("not allowed"), node.schema),
    )
    rules = coalesce(_try_cast_variant(node.schema, _OBJECT), false_schema_rules)
    return node.withField("type", _type_name(node.value)).withField("rules", rules)


def _typed_value(node: Column, data_type: str, *json_types: str) -> Column:
    """Cast a node's value if its type is in ``json_types``; otherwise return null to skip inapplicable keywords."""
    return when(node.type.isin(*json_types), _try_cast_variant(node.value, data_type))


def _violates_rule(node: Column, rule: Column, schema: Column) -> Column:
    """Return whether a node's value violates a rule that has no subschemas."""

    def to_json_strings(values: Column) -> Column:
        return transform(values, lambda x: to_json(x))

    limit = _try_cast_variant(rule.value, "double")
    rule_text = _try_cast_variant(rule.value, "string")
    allowed_types = coalesce(
        _try_cast_variant(rule.value, "array<string>"), array(rule_text)
    )
    widened_type = when(node.type == "integer", "number").otherwise(node.type)
    number = _typed_value(node, "double", "integer", "number")
    string = _typed_value(node, "string", "string")
    items = _typed_value(node, _LIST, "array")
    keys = map_keys(_typed_value(node, _OBJECT, "object"))
    decimal_type = "decimal(38,18)"
    violation_conditions = {
        "type": ~arrays_overlap(allowed_types, array(node.type, widened_type)),
        "not allowed": lit(True),
        "enum": ~array_contains(
            to_json_strings(_try_cast_variant(rule.value, _LIST)), to_json(node.value)
        ),
        "const": to_json(rule.value) != to_json(node.value),
        "minimum": number < limit,
        "maximum": number > limit,
        "exclusiveMinimum": number <= limit,
        "exclusiveMaximum": number >= limit,
        "multipleOf": coalesce(
            try_mod(
                _typed_value(node, decimal_type, "integer", "number"),
                _try_cast_variant(rule.value, decimal_type),
            )
            != 0,
            try_mod(number, limit) != 0,
        ),
        "minLength": length(string) < limit,
        "maxLength": length(string) > limit,
        "pattern": when(
            array_contains(schema.patterns, rule_text), ~regexp_like(string, rule_text)
        ),
        "minItems": array_size(items) < limit,
        "maxItems": array_size(items) > limit,
        "uniqueItems": _try_cast_variant(rule.value, "boolean")
        & (array_distinct(to_json_strings(items)) != to_json_strings(items)),
        "minProperties": array_size(keys) < limit,
        "maxProperties": array_size(keys) > limit,
    }
    return _match_keyword(rule.key, violation_conditions)


def _resolve_ref(node: Column, reference: Column, schema: Column) -> Column:
    """Resolve a reference such as ``#/$defs/name`` to its subschema; return null if it is missing or circular."""

    def resolve_segment(subschema: Column, segment: Column) -> Column:
        name = replace(replace(segment, lit("~1"), lit("/")), lit("~0"), lit("~"))
        return coalesce(
            try_element_at(_try_cast_variant(subschema, _OBJECT), name),
            get(_try_cast_variant(subschema, _LIST), segment.try_cast("int")),
        )

    segments = split(reference, "/")
    target = aggregate(
        F.slice(segments, 2, size(segments)), schema.root, resolve_segment
    )
    return when((segments[0] == "#") & ~array_contains(node.refs, reference), target)


def _branch_id(node: Column, rule: Column, index: Column) -> Column:
    return xxhash64(node.branch, node.path, rule.key, to_json(rule.value), index)


def _findings(node: Column, rule: Column, schema: Column) -> Column:
    """Evaluate one rule against a node's value and return its findings, or null."""

    def make_finding(
        message: Column,
        branch: Column,
        candidates: Column | None = None,
        min_passed: int = 1,
        max_passed: int = 2**31 - 1,
    ) -> Column:
        branches = (
            array()
            if candidates is None
            else transform(candidates, lambda _, index: _branch_id(node, rule, index))
        )
        return array(
            struct(branch, message, branches, lit(min_passed), lit(max_passed))
        ).cast(_FINDINGS_TYPE)

    def report_missing_property(name: Column) -> Column:
        return make_finding(
            format_string("%s.%s: %s", node.path, name, rule.key), node.branch
        )

    message = format_string("%s: %s", node.path, rule.key)
    rule_text = _try_cast_variant(rule.value, "string")
    keys = map_keys(_typed_value(node, _OBJECT, "object"))
    dependencies = map_filter(
        _try_cast_variant(rule.value, "map<string,array<string>>"),
        lambda key, _: array_contains(keys, key),
    )
    required_keys = coalesce(
        _try_cast_variant(rule.value, "array<string>"),
        _concat_arrays(map_values(dependencies)),
    )
    unsupported_conditions = {
        "$ref": _resolve_ref(node, rule_text, schema).isNull(),
        "pattern": ~array_contains(schema.patterns, rule_text),
        "items": _try_cast_variant(rule.value, _LIST).isNotNull(),
    }
    branching_findings = {
        "anyOf": make_finding(
            message, node.branch, _try_cast_variant(rule.value, _LIST)
        ),
        "oneOf": make_finding(
            message, node.branch, _try_cast_variant(rule.value, _LIST), max_passed=1
        ),
        "not": make_finding(
            message, node.branch, array(rule.value), min_passed=0, max_passed=0
        ),
        "contains": when(
            node.type == "array",
            make_finding(message, node.branch, _try_cast_variant(node.value, _LIST)),
        ),
    }
    is_unsupported = _match_keyword(rule.key, unsupported_conditions).otherwise(
        rule.key.isin(UNSUPPORTED_KEYWORDS)
    )
    return (
        _match_keyword(rule.key, branching_findings)
        .when(
            is_unsupported,
            make_finding(
                format_string("%s: unsupported %s", node.path, rule.key),
                lit(_ROOT_BRANCH),
            ),
        )
        .when(
            rule.key.isin("required", "dependentRequired"),
            flatten(
                transform(array_except(required_keys, keys), report_missing_property)
            ),
        )
        .when(_violates_rule(node, rule, schema), make_finding(message, node.branch))
    )


def _child_nodes(node: Column, rule: Column, schema: Column) -> Column:
    """Return the child nodes for one rule's subschemas, or null."""
    subschemas = _try_cast_variant(rule.value, _LIST)
    reference = _try_cast_variant(rule.value, "string")
    properties = _typed_value(node, _OBJECT, "object")
    items = _typed_value(node, _LIST, "array")
    empty_refs = array().cast("array<string>")

    def make_node(
        path: Column, value: Column, subschema: Column, branch: Column, refs: Column
    ) -> Column:
        fields = {
            "path": path,
            "value": value,
            "schema": subschema,
            "branch": branch,
            "refs": refs,
        }
        return struct(*(field.alias(name) for name, field in fields.items()))

    def make_same_value_node(
        subschema: Column, branch: Column = node.branch, refs: Column = node.refs
    ) -> Column:
        return make_node(node.path, node.value, subschema, branch, refs)

    def make_property_node(name: Column, value: Column, subschema: Column) -> Column:
        return make_node(
            concat_ws(".", node.path, name), value, subschema, node.branch, empty_refs
        )

    def make_item_node(
        index: Column, value: Column, subschema: Column, branch: Column = node.branch
    ) -> Column:
        return make_node(
            concat(node.path, lit("["), index.cast("string"), lit("]")),
            value,
            subschema,
            branch,
            empty_refs,
        )

    def make_additional_property_node(entry: Column) -> Column:
        is_declared = map_contains_key(
            _try_cast_variant(node.rules["properties"], _OBJECT), entry.key
        ).eqNullSafe(True)
        return when(
            ~is_declared, make_property_node(entry.key, entry.value, rule.value)
        )

    def make_non_prefix_item_node(value: Column, index: Column) -> Column:
        n_prefix_items = zeroifnull(
            array_size(_try_cast_variant(node.rules["prefixItems"], _LIST))
        )
        return when(index >= n_prefix_items, make_item_node(index, value, rule.value))

    alternatives = transform(
        subschemas,
        lambda subschema, index: make_same_value_node(
            subschema, _branch_id(node, rule, index)
        ),
    )
    children = {
        "properties": map_values(
            map_zip_with(
                properties, _try_cast_variant(rule.value, _OBJECT), make_property_node
            )
        ),
        "additionalProperties": transform(
            map_entries(properties), make_additional_property_node
        ),
        "propertyNames": transform(
            map_keys(properties),
            lambda name: make_property_node(name, name.cast("variant"), rule.value),
        ),
        "prefixItems": transform(
            subschemas,
            lambda subschema, index: make_item_node(
                index, get(items, index), subschema
            ),
        ),
        "items": transform(items, make_non_prefix_item_node),
        "contains": transform(
            items,
            lambda item, index: make_item_node(
                index, item, rule.value, _branch_id(node, rule, index)
            ),
        ),
        "$ref": array(
            make_same_value_node(
                _resolve_ref(node, reference, schema),
                refs=array_append(node.refs, reference),
            )
        ),
        "allOf": transform(
            subschemas, lambda subschema: make_same_value_node(subschema)
        ),
        "anyOf": alternatives,
        "oneOf": alternatives,
        "not": array(make_same_value_node(rule.value, _branch_id(node, rule, lit(0)))),
    }
    return F.filter(
        _match_keyword(rule.key, children),
        lambda child: child.value.isNotNull() & child.schema.isNotNull(),
    )


def _resolve_violations(findings: Column) -> Column:
    """Return the messages of the violations in the root branch. Inner findings must come before outer ones."""

    def is_violation(finding: Column, failed_branches: Column) -> Column:
        n_passed = size(
            F.filter(
                finding.branches,
                lambda branch: ~array_contains(failed_branches, branch),
            )
        )
        return ~n_passed.between(finding.least, finding.most)

    def accumulate_failed_branches(acc: Column, finding: Column) -> Column:
        return when(
            is_violation(finding, acc), array_append(acc, finding.branch)
        ).otherwise(acc)

    def get_root_messages(failed_branches: Column) -> Column:
        return F.filter(
            findings,
            lambda x: (x.branch == _ROOT_BRANCH) & is_violation(x, failed_branches),
        )["message"]

    branch_findings = F.filter(findings, lambda x: x.branch != _ROOT_BRANCH)
    return sort_array(
        array_distinct(
            aggregate(
                branch_findings,
                array().cast("array<bigint>"),
                accumulate_failed_branches,
                get_root_messages,
            )
        )
    )


def _valid_patterns(parsed: Column) -> Column:
    """Return the schema's regex patterns that compile. Matching against an invalid pattern would fail the whole job."""
    quoted_patterns = regexp_extract_all(
        to_json(parsed), lit(r'"pattern":("(?:[^"\\]++|\\.)*+")')
    )
    patterns = transform(
        quoted_patterns, lambda x: _try_cast_variant(try_parse_json(x), "string")
    )
    compile_method = lit("java.util.regex.Pattern"), lit("compile")
    return F.filter(
        patterns, lambda pattern: try_reflect(*compile_method, pattern).isNotNull()
    )


def parse_schema(schema_json: Column | str) -> Column:
    """Parse a JSON Schema into the struct that :func:`schema_errors` expects; return null for invalid JSON."""
    parsed = try_parse_json(schema_json)
    schema_struct = struct(
        parsed.alias("root"),
        # The number of objects is an upper bound on the nesting depth.
        regexp_count(schema_json, lit(r"\{")).alias("depth"),
        to_json(parsed).contains('"$ref"').alias("has_refs"),
        _valid_patterns(parsed).alias("patterns"),
    )
    return when(parsed.isNotNull(), schema_struct)


def schema_errors(value: Column, schema: Column) -> Column:
    """Validate a variant ``value`` against a parsed ``schema`` and return sorted errors such as ``$.tags[2]: type``.

    Draft 2020-12 keywords are checked to any depth, and a null schema accepts any value. Keywords in
    ``UNSUPPORTED_KEYWORDS``, a ``pattern`` that is not a valid Java regex, and a ``$ref`` that points outside the
    schema or cycles without descending into the value are reported as ``unsupported``. ``format`` is only an
    annotation. Runtime is linear in the size of the value but quadratic in the number of failed branches.
    """

    def make_state(nodes: Column, findings: Column) -> Column:
        return struct(
            transform(nodes.cast(_NODES_TYPE), _resolve_node).alias("nodes"),
            findings.alias("findings"),
        )

    def process_level(state: Column, _: Column) -> Column:
        def flat_map_rules(func: Callable[..., Column]) -> Column:
            def apply_to_node(node: Column) -> Column:
                return _concat_arrays(
                    transform(
                        map_entries(node.rules), lambda rule: func(node, rule, schema)
                    )
                )

            return _concat_arrays(transform(state.nodes, apply_to_node))

        next_state = make_state(
            flat_map_rules(_child_nodes),
            concat(flat_map_rules(_findings), state.findings),
        )
        return when(size(state.nodes) > 0, next_state).otherwise(state)

    # With references, each nesting level of the value may traverse the whole schema again.
    max_traversals = when(
        schema.has_refs, regexp_count(to_json(value), lit(r"[{\[]")) + 1
    ).otherwise(1)
    levels = sequence(lit(0), zeroifnull((schema.depth + 1) * max_traversals))
    root = struct(lit("$"), value, schema.root, lit(_ROOT_BRANCH), array())
    initial_state = make_state(array(root), array().cast(_FINDINGS_TYPE))
    return aggregate(
        levels,
        initial_state,
        process_level,
        lambda state: _resolve_violations(state.findings),
    )
