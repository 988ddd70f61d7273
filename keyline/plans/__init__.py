"""Ready-made jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

- :mod:`keyline.plans.words`    word counts and line statistics over text files of words
- :mod:`keyline.plans.urls`     (course, teacher) counts over access-log lines
- :mod:`keyline.plans.userdays` user activity over ``user_id,day`` lines
- :mod:`keyline.plans.keyed`    joins, co-groups and keyed folds over keyed records
- :mod:`keyline.plans.integers` row transforms, global folds, ranking and layout over integer lists
- :mod:`keyline.plans.fields`   field splitting, lengths, array access, arithmetic, record reshaping
- :mod:`keyline.plans.reuse`    one result feeding several outputs via cache, disk or checkpoint

``python -m keyline list`` prints them all.
"""
