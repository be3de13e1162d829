horizon AS (SELECT CAST(range AS INTEGER) AS period FROM range(46, 53))
