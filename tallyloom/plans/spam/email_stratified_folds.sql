SELECT email_id, label, if(place < 0, 'test', 'train') AS side,
       if(place < 0, NULL, 5 * place // (n - n_test))::INTEGER AS fold
FROM (SELECT *, count(*) OVER (PARTITION BY label) AS n, ceil(n / 5)::BIGINT AS n_test,
             row_number() OVER (PARTITION BY label ORDER BY md5('42:' || email_id)) - n_test - 1 AS place
      FROM email_labels WHERE label IS NOT NULL)
