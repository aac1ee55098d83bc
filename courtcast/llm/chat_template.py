"""The chat template: ``<|im_start|>role\\ntext<|im_end|>\\n`` for every turn.

In roles and message text, backslashes are doubled and ``<|`` is escaped as ``<\\|`` to prevent
special token injection. A newline in a role is escaped as ``\\n``.
"""

import re

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(
    rf"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)


def escape_text(text: str) -> str:
    """Escape text for use between the turn markers."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def format_role_line(role: str) -> str:
    """Format the escaped role line that follows the start marker."""
    return escape_text(role).replace("\n", "\\n") + "\n"


def unescape(escaped: str) -> str:
    """Restore the original role or text from its escaped form."""
    return _ESCAPED.sub(lambda match: "\n" if match[1] == "n" else match[1], escaped)


def parse_turns(conversation: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into ``(role, text)`` pairs."""
    return [
        (unescape(role), unescape(text)) for role, text in _TURN.findall(conversation)
    ]
