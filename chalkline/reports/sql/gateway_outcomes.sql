SELECT bank_name, discriminator, description, count(*) AS n_transactions, total(amount) AS total_amount,
    count(*) / sum(count(*)) OVER (PARTITION BY bank_name, discriminator) AS outcome_share
FROM transactions
GROUP BY bank_name, discriminator, description
