"""Small synthetic tables whose ratings correlate with profile features, giving models a signal to learn."""

import random

from tests.support import with_line_numbers


def make_synthetic_tables(n_users=150, n_businesses=50, n_ratings=4_000):
    rng = random.Random(0)
    user_biases = {f"u{i}": rng.uniform(-1, 1) for i in range(n_users)}
    business_biases = {f"b{i}": rng.uniform(-1, 1) for i in range(n_businesses)}

    def sample_rating():
        user_id = f"u{int(n_users * rng.random() ** 2)}"
        business_id = f"b{int(n_businesses * rng.random() ** 3)}"
        stars = (
            3.5
            + user_biases[user_id]
            + business_biases[business_id]
            + rng.gauss(0, 0.5)
        )
        return user_id, business_id, float(min(5, max(1, int(stars))))

    # The last user and the last business have no profile.
    return {
        "ratings_train": with_line_numbers(sample_rating() for _ in range(n_ratings)),
        "ratings_val": with_line_numbers(
            sample_rating() for _ in range(n_ratings // 3)
        ),
        "score_pairs": with_line_numbers(
            sample_rating()[:2] for _ in range(n_ratings // 4)
        ),
        "user_profiles": [
            {
                "user_id": user_id,
                "average_stars": 3 + bias,
                "fans": rng.choice([None, 0, 1, 9]),
                "funny": 1,
            }
            for user_id, bias in list(user_biases.items())[:-1]
        ],
        "business_profiles": [
            {
                "business_id": business_id,
                "stars": 3 + bias,
                "categories": ", ".join(rng.sample("ABCDEFG", 2)),
            }
            for business_id, bias in list(business_biases.items())[:-1]
        ],
        "photos": [
            (f"p{i}", rng.choice(list(business_biases)), "food")
            for i in range(n_businesses)
        ],
    }
