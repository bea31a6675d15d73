import pytest

from cadenza.plans import taste
from conftest import compare


@pytest.mark.parametrize("job,sql", [
    (taste.user_genre_profile, taste.USER_GENRE_PROFILE_SQL),
    (taste.weighted_audio_means, taste.WEIGHTED_AUDIO_MEANS_SQL),
    (taste.genre_preference_matrix, taste.GENRE_PREFERENCE_MATRIX_SQL),
    (taste.user_genre_diversity, taste.USER_GENRE_DIVERSITY_SQL),
])
def test_taste_matches_sql(spark, small, job, sql):
    compare(job(spark, small), small, sql)
