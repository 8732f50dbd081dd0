-- uses: mall_visits
SELECT * EXCLUDE n_shops FROM mall_visits
