"""What the tests share: a session, builders for small tables, and the comparison with SQL."""

import pytest

pytest.register_assert_rewrite("tests.support.comparison")
