"""Building blocks for Spark SQL expressions over documents."""

# Treat null text as empty and replace invalid UTF-8 bytes with the Unicode replacement character.
TEXT_EXPR = "make_valid_utf8(coalesce(text, ''))"
TEXT_KEY_EXPR = f"unhex(sha2({TEXT_EXPR}, 256))"


def let(body: str, /, **bindings: str) -> str:
    """Bind named SQL expressions for use in ``body``. Each is evaluated once and may reference earlier ones.

    Without this, Spark re-evaluates an expression used inside a lambda for every element.
    """
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body
