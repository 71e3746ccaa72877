"""Validate before execution that generated SQL is a single read-only query on a single table.

``spark.sql`` executes commands eagerly, so the text is first passed directly to Spark's parser and
the resulting logical plan is inspected. The parser is available only on the driver, so a query log
is first reduced to its few distinct templates, which are then validated in batches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, isnotnull

from registrail.functions.statements import TABLE_SUFFIX, statement_template
from registrail.schemas import ATTEMPT_KEY, TEXT, columns
from registrail.session import format_error
from registrail.sources.files import from_rows, read_folders
from registrail.sources.scratch import new_folder

STATEMENTS_AT_ONCE = 500
VERDICTS = columns(country=TEXT, template=TEXT, verdict=TEXT)

REJECTION_MESSAGES = {
    "not_a_query": "The text is not exactly one valid query",
    "outside_code": "A statement may not invoke scripts or host-language methods",
    "other_source": "A statement may read only its own country's table",
}
REFLECTION_FUNCTIONS = {"java_method", "reflect", "try_reflect"}
# Leaf plan nodes that read no stored data. Any other leaf must be a table with an allowed name.
DATA_FREE_LEAVES = {
    "OneRowRelation",
    "LocalRelation",
    "ResolvedInlineTable",
    "UnresolvedInlineTable",
}
# Table-valued functions that generate rows from their arguments alone.
DATA_FREE_FUNCTIONS = {
    *("range", "stack", "json_tuple", "collations", "sql_keywords"),
    *("explode", "posexplode", "inline", "variant_explode"),
    *("explode_outer", "posexplode_outer", "inline_outer", "variant_explode_outer"),
}
LIMIT_NODES = {"GlobalLimit", "LimitAll"}
# Plan nodes that can appear between an outermost LIMIT and its ORDER BY.
LIMIT_WRAPPER_NODES = {
    "GlobalLimit",
    "LocalLimit",
    "Offset",
    "PipeOperator",
    "WithWindowDefinition",
}
WHITESPACE_OR_COMMENTS = r"(?>\s|--[^\r\n]*|/\*.*?\*/)*"
TRAILING_SEMICOLON = re.compile(rf";(?={WHITESPACE_OR_COMMENTS}\Z)", re.DOTALL)
TRAILING_OPEN_PAREN = re.compile(rf"\({WHITESPACE_OR_COMMENTS}\Z", re.DOTALL)
LEADING_CLOSE_PAREN = re.compile(rf"{WHITESPACE_OR_COMMENTS}\)", re.DOTALL)


class ValidationResult(NamedTuple):
    """The verdict for a statement. If allowed, ``query`` holds the validated SQL to execute.

    The flags indicate whether it ends in ORDER BY, ends in LIMIT, or contains a LIMIT anywhere.
    """

    verdict: str
    reason: str | None = None
    query: str | None = None
    has_order: bool = False
    has_limit: bool = False
    any_limit: bool = False


class StatementValidator:
    """Statically validates statements without executing or resolving them. Not a sandbox."""

    def __init__(self, spark: SparkSession):
        self._parser = spark._jsparkSession.sessionState().sqlParser()
        self._subquery = spark._jvm.java.lang.Class.forName(
            "org.apache.spark.sql.catalyst.expressions.SubqueryExpression"
        )

    def check(self, sql_text: str, table_name: str) -> ValidationResult:
        """Return the first matching verdict: not_a_query, outside_code, other_source or allowed."""
        try:
            query, plan = self._parse(sql_text)
        except (PySparkException, Py4JJavaError) as error:
            return ValidationResult(
                "not_a_query",
                f"{REJECTION_MESSAGES['not_a_query']}: {format_error(error)}",
            )
        findings = set(self._findings(plan, table_name))
        for verdict, reason in REJECTION_MESSAGES.items():
            if verdict in findings:
                return ValidationResult(verdict, reason)
        return _build_allowed_result(
            query, _unwrap_plan(plan), any_limit="limit" in findings
        )

    def without_arbitrary_limit(self, query: str) -> str:
        """Rewrite a validated query's outermost LIMIT to LIMIT ALL if it has no ORDER BY."""
        # Mask "${" with a string of the same length to preserve character offsets.
        limit_node = node = _unwrap_plan(self._tree(query.replace("${", "$_")))
        while node.nodeName() in LIMIT_WRAPPER_NODES:
            node = node.child()
        if limit_node.nodeName() != "GlobalLimit" or _is_order_by(node):
            return query
        origin = limit_node.limitExpr().origin()
        prefix = query[: origin.startIndex().get()]
        suffix = query[origin.stopIndex().get() + 1 :]
        while (opening := TRAILING_OPEN_PAREN.search(prefix)) and (
            closing := LEADING_CLOSE_PAREN.match(suffix)
        ):
            prefix = prefix[: opening.start()]
            suffix = suffix[closing.end() :]
        return f"{prefix} ALL {suffix}"

    def _parse(self, sql_text: str) -> tuple[str, JavaObject]:
        """Return the SQL without its trailing semicolon, along with its parsed plan.

        The regex can also match a semicolon inside a string literal, so the parser confirms it.
        """
        for semicolon in TRAILING_SEMICOLON.finditer(sql_text):
            query = sql_text[: semicolon.start()]
            try:
                return query, self._tree(query)
            except PySparkException:
                continue
        return sql_text, self._tree(sql_text)

    def _tree(self, query: str) -> JavaObject:
        # Stop the parser from substituting "${name}", since statements run without substitution.
        return self._parser.parseQuery(query.replace("${", "$ {"))

    def _findings(self, root: JavaObject, table_name: str) -> Iterator[str]:
        """Yield a plan's violations and limits, checking each node against the names in scope."""
        stack = [(root, frozenset({table_name.lower()}))]
        while stack:
            plan, scope = stack.pop()
            node_name, children = plan.nodeName(), _seq_to_list(plan.children())
            expressions = _seq_to_list(plan.expressions())
            if node_name == "UnresolvedWith":
                for cte in _seq_to_list(plan.cteRelations()):
                    extended_scope = scope | {cte._1().lower()}
                    stack.append(
                        (cte._2(), extended_scope if plan.allowRecursion() else scope)
                    )
                    scope = extended_scope
            elif node_name == "WithWindowDefinition":
                expressions += _seq_to_list(plan.windowDefinitions().values().toSeq())
            elif node_name == "UnresolvedRelation":
                *qualifiers, name = _lowercase_name_parts(plan.multipartIdentifier())
                if qualifiers or name not in scope:
                    yield "other_source"
            elif node_name == "PlanWithUnresolvedIdentifier":
                if (name_parts := self._spelled_out(plan)) is None:
                    yield "other_source"
                else:
                    children.append(
                        plan.planBuilder().apply(name_parts, plan.children())
                    )
            elif node_name == "UnresolvedTableValuedFunction":
                *qualifiers, name = _lowercase_name_parts(plan.name())
                if qualifiers or name not in DATA_FREE_FUNCTIONS:
                    yield (
                        "outside_code"
                        if name in REFLECTION_FUNCTIONS
                        else "other_source"
                    )
            elif node_name == "ScriptTransformation":
                yield "outside_code"
            elif node_name in LIMIT_NODES:
                yield "limit"
            elif not children and node_name not in DATA_FREE_LEAVES:
                yield "other_source"
            for expr_node_name, expr in _walk_expressions(expressions):
                if expr_node_name == "ExpressionWithUnresolvedIdentifier":
                    # A computed identifier could resolve to any function.
                    if (name_parts := self._spelled_out(expr)) is None:
                        yield "outside_code"
                    else:
                        expressions.append(
                            expr.exprBuilder().apply(name_parts, expr.otherExprs())
                        )
                elif _get_function_name(expr_node_name, expr) in REFLECTION_FUNCTIONS:
                    yield "outside_code"
                elif self._subquery.isInstance(expr):
                    children.append(expr.plan())
            stack += [(child, scope) for child in children]

    def _spelled_out(self, clause: JavaObject) -> JavaObject | None:
        """Return an IDENTIFIER clause's name parts, or None if it is not a valid literal."""
        identifier = clause.identifierExpr()
        if identifier.nodeName() != "Literal" or "${" in identifier.toString():
            return None
        try:
            return self._parser.parseMultipartIdentifier(identifier.toString())
        except PySparkException:
            return None


def validate_logged_statements(log: DataFrame) -> DataFrame:
    """Return the verdict and ``uses`` count per distinct country and statement in a query log."""
    spark = log.sparkSession
    validator = StatementValidator(log.sparkSession)
    paths = []
    statements = (
        log.filter(isnotnull("sql_text"))
        .groupBy("country", "sql_text")
        .agg(count_distinct(*ATTEMPT_KEY).alias("uses"))
        .withColumn("template", statement_template(col("sql_text")))
    )
    templates = statements.select("country", "template").distinct()
    for batch in batched(templates.toLocalIterator(), STATEMENTS_AT_ONCE):
        rows = [
            (
                country,
                template,
                validator.check(template, country + TABLE_SUFFIX).verdict,
            )
            for country, template in batch
        ]
        paths.append(new_folder(spark))
        from_rows(spark, rows, VERDICTS).write.parquet(paths[-1])
    validated = statements.join(read_folders(spark, paths, VERDICTS), templates.columns)
    return validated.select("country", "sql_text", "verdict", "uses")


def _seq_to_list(sequence: JavaObject) -> list:
    return [sequence.apply(index) for index in range(sequence.size())]


def _walk_expressions(
    expressions: list[JavaObject],
) -> Iterator[tuple[str, JavaObject]]:
    """Yield the expressions and their descendants, skipping literals and plain column references.

    The list is consumed as a stack, so items appended during iteration are also visited.
    """
    while expressions:
        expr = expressions.pop()
        node_name = expr.nodeName()
        if node_name in ("Literal", "UnresolvedAttribute", "UnresolvedStar"):
            continue
        yield node_name, expr
        expressions += _seq_to_list(expr.children())
        if (
            node_name == "UnresolvedStarExceptOrReplace"
            and expr.replacements().isDefined()
        ):
            expressions += _seq_to_list(expr.replacements().get())


def _get_function_name(node_name: str, expr: JavaObject) -> str | None:
    if node_name == "UnresolvedFunction":
        return expr.nameParts().last().lower()
    return (
        expr.name().funcName().lower() if node_name == "UnresolvedGenerator" else None
    )


def _lowercase_name_parts(name_parts: JavaObject) -> list[str]:
    return [part.lower() for part in _seq_to_list(name_parts)]


def _unwrap_plan(plan: JavaObject) -> JavaObject:
    while plan.nodeName() in ("UnresolvedWith", "WithWindowDefinition"):
        plan = plan.child()
    return plan


def _is_order_by(plan: JavaObject) -> bool:
    return plan.nodeName() == "Sort" and getattr(plan, "global")()


def _build_allowed_result(
    query: str, plan: JavaObject, any_limit: bool
) -> ValidationResult:
    node_name = plan.nodeName()
    return ValidationResult(
        "allowed",
        query=query,
        has_order=(plan.child().nodeName() if node_name == "Offset" else node_name)
        == "Sort",
        has_limit=node_name in LIMIT_NODES,
        any_limit=any_limit,
    )
