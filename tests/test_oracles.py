"""Every job that states its result in SQL is compared with that SQL, run by DuckDB
over the same tables: the regular tables and the odd ones (nulls, repeats, repeated keys)."""

from __future__ import annotations

import pytest

from streamkit.plans import auth, orders, payments, shop, stock, text, ticks

from .compare import same_rows
from .conftest import duck


SPLITTABLE = [(orders, "running_spend"), (orders, "count_windows"), (orders, "user_sessions"),
              (orders, "spend_state_with_expiry"), (payments, "connect_orders_payments"),
              (stock, "running_min_price"), (stock, "running_max_by_price"), (stock, "running_avg_price"),
              (text, "word_count_running"), (auth, "failed_login_streak"), (auth, "login_pattern_alerts"),
              (shop, "ad_attribution"), (ticks, "price_surge_signals")]


@pytest.mark.parametrize("mod,name", SPLITTABLE, ids=[n for _, n in SPLITTABLE])
def test_split_path_matches_sql(spark, tables, mod, name):
    """The same jobs with every key split into (key, bucket) groups, as for a very large key."""
    base = tables("odd")
    got = getattr(mod, name)(spark, base, split_above=None).toPandas()
    want = duck(base).sql(getattr(mod, name.upper() + "_SQL")).df()
    want = want[list(got.columns)]
    ok, why = same_rows(got, want)
    assert ok, why
