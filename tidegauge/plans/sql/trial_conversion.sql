-- uses: spans
WITH waits AS (
    SELECT start_month, account_id, (
        SELECT min(paid.start_date - trial.start_date) FROM spans paid
        WHERE paid.account_id = trial.account_id AND paid.is_trial IS NOT TRUE AND paid.amount > 0
          AND paid.start_date - trial.start_date BETWEEN 0 AND 90
    ) AS wait
    FROM spans trial
    WHERE is_trial AND account_id IS NOT NULL AND start_date IS NOT NULL
)
SELECT start_month AS trial_month, referral_source, count(*) AS trials, count(wait) AS converted,
       converted / trials AS conversion_rate, avg(wait) AS mean_days
FROM waits LEFT JOIN accounts USING (account_id)
GROUP BY 1, 2
