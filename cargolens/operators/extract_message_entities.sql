-- First category, department and shipping mode (ascending vocabulary order) named in each question.
WITH vocab AS (
    SELECT
        list_sort(list(DISTINCT product_category) FILTER (WHERE product_category NOT IN ('nan', ''))) AS cats,
        list_sort(list(DISTINCT department) FILTER (WHERE department NOT IN ('nan', ''))) AS depts,
        list_sort(list(DISTINCT shipping_mode) FILTER (WHERE shipping_mode NOT IN ('nan', ''))) AS modes
    FROM lines
),
msgs AS (SELECT DISTINCT ON (message_id) message_id, text FROM order_questions)
SELECT message_id,
    CASE WHEN text IS NOT NULL THEN list_filter(cats, lambda x: contains(lower(text), lower(x)))[1] END AS category,
    CASE WHEN text IS NOT NULL THEN list_filter(depts, lambda x: contains(lower(text), lower(x)))[1] END AS department,
    CASE WHEN text IS NOT NULL THEN list_filter(modes, lambda x: contains(lower(text), lower(x)))[1] END AS shipping_mode
FROM msgs, vocab
