WITH filled AS (
    SELECT 'site_users' AS table_name, count(*) AS row_count,
           MAP {'id': count(id), 'creation_date': count(creation_date)} AS per_column
    FROM site_users
    UNION ALL
    SELECT 'posts_questions', count(*),
           MAP {'id': count(id), 'owner_user_id': count(owner_user_id), 'creation_date': count(creation_date),
                'tags': count(tags), 'community_owned_date': count(community_owned_date),
                'answer_count': count(answer_count), 'comment_count': count(comment_count),
                'accepted_answer_id': count(accepted_answer_id)}
    FROM posts_questions
    UNION ALL
    SELECT 'posts_answers', count(*),
           MAP {'id': count(id), 'parent_id': count(parent_id), 'owner_user_id': count(owner_user_id),
                'creation_date': count(creation_date), 'community_owned_date': count(community_owned_date),
                'body': count(body)}
    FROM posts_answers
    UNION ALL
    SELECT 'post_votes', count(*),
           MAP {'post_id': count(post_id), 'vote_type_id': count(vote_type_id),
                'creation_date': count(creation_date)}
    FROM post_votes
    UNION ALL
    SELECT 'post_comments', count(*), MAP {'user_id': count(user_id), 'creation_date': count(creation_date)}
    FROM post_comments
    UNION ALL
    SELECT 'site_tags', count(*), MAP {'tag_name': count(tag_name), 'count': count(count)}
    FROM site_tags
)
SELECT table_name, unnest(map_keys(per_column)) AS column_name, row_count,
       row_count - unnest(map_values(per_column)) AS null_count
FROM filled
