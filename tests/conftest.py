"""Makes the shared session fixture known to all tests."""

from playmart_testing import spark
