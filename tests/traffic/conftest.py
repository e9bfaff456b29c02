from __future__ import annotations

import pytest


@pytest.fixture
def given_to(monkeypatch):
    """Spy on a module's function, recording the positional argument at index ``at`` of each call."""

    def install_spy(module, function_name: str, at: int = 0) -> list:
        captured_args = []
        original_func = getattr(module, function_name)

        def spy(*args, **kwargs):
            captured_args.append(args[at])
            return original_func(*args, **kwargs)

        monkeypatch.setattr(module, function_name, spy)
        return captured_args

    return install_spy
