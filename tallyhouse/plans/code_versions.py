"""Compute a code version that changes only when the logic changes.

The hash covers the AST of a function, the ASTs of all functions in this package that it uses, and
the values of the constants they use. Comments, docstrings, annotations and formatting are ignored.
"""

import ast
import inspect
import textwrap
from collections.abc import Iterator, Mapping
from functools import cache, partial
from hashlib import sha256
from types import CodeType, FunctionType, ModuleType

_PACKAGE = __name__.partition(".")[0]


def compute_code_version(*parts: object) -> str:
    """Return a short hash of the given functions and plain values."""
    return sha256("\n".join(_serialize_for_hash(parts, set())).encode()).hexdigest()[
        :12
    ]


def _serialize_for_hash(value: object, seen: set[FunctionType]) -> Iterator[str]:
    if isinstance(value, partial):
        yield from _serialize_for_hash((value.func, value.args, value.keywords), seen)
    elif isinstance(value, FunctionType):
        if value not in seen:
            seen.add(value)
            tree = _syntax_tree(value.__code__)
            yield ast.unparse(tree)
            yield from _serialize_for_hash(_find_dependencies(value, tree), seen)
    elif isinstance(value, Mapping):
        yield from _serialize_for_hash(list(value.items()), seen)
    elif isinstance(value, list | tuple | set | frozenset):
        for item in value if isinstance(value, list | tuple) else sorted(value):
            yield from _serialize_for_hash(item, seen)
        yield ";"
    else:
        yield repr(value)


@cache
def _syntax_tree(code: CodeType) -> ast.AST:
    tree = ast.parse(textwrap.dedent(inspect.getsource(code)))
    for node in ast.walk(tree):
        if isinstance(node, ast.FunctionDef):
            node.body, node.returns = (
                node.body[ast.get_docstring(node) is not None :],
                None,
            )
        elif isinstance(node, ast.arg):
            node.annotation = None
    return tree


def _find_dependencies(function: FunctionType, tree: ast.AST) -> list[object]:
    """Return the constants and the package or same-module functions that a function references."""
    scope = function.__globals__ | inspect.getclosurevars(function).nonlocals
    referenced = []
    for node in ast.walk(tree):
        if isinstance(node, ast.Name) and node.id in scope:
            referenced.append(scope[node.id])
        elif isinstance(node, ast.Attribute) and isinstance(node.value, ast.Name):
            module = scope.get(node.value.id)
            if isinstance(module, ModuleType) and module.__name__.startswith(_PACKAGE):
                referenced.append(getattr(module, node.attr, None))
    module_prefixes = (_PACKAGE, function.__module__)
    return [
        value
        for value in map(inspect.unwrap, referenced)
        if not (callable(value) or isinstance(value, ModuleType))
        or (
            isinstance(value, FunctionType)
            and value.__module__.startswith(module_prefixes)
        )
    ]
