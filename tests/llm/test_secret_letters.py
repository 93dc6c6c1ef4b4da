"""Random strings without digits."""

import os

from linkrank.llm.secrets import find_secrets


def test_random_letters_are_secrets_and_identifiers_are_not():
    # All strings here are made up for the test.
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    for value in ["qXvKzRwPjTgHbNcLmYdF", "xkqzvjwpfhgtbrmcdlzn", "QZ/xkVw+PjtGhbNcLmYdFs=="]:
        text = f"see {value} here"
        assert [text[a:b] for a, _, b in find_secrets(text, path)] == [value]
    for value in ["get_user_id_from_db_name", "getUserIdFromDbName", "some-long-identifier-name", "internationalization", "/usr/local/share/applications"]:
        assert find_secrets(f"see {value} here", path) == []
