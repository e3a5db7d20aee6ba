from padron.plans import profile
from tests.compare import assert_same_bag


def test_preview_is_the_start_of_the_profile(spark, odd):
    assert_same_bag(profile.ownership_profile_preview_from(spark, odd), odd, profile.OWNERSHIP_PROFILE_PREVIEW_SQL)
