"""Settings reach the session builder."""

from starloom.session import SETTINGS, configure


class _Builder:
    def config(self, map):
        return map


def test_settings_are_applied():
    assert configure(_Builder()) == SETTINGS
