SELECT rank() OVER (ORDER BY family_breeds DESC, trait)::INT AS place, trait, family_breeds AS num_breeds
FROM family_trait_lift
WHERE family_breeds > 0 AND trait NOT IN ('affectionate', 'friendly', 'gentle', 'playful', 'devoted',
    'patient', 'docile', 'good-natured', 'sweet-tempered', 'calm')
QUALIFY place <= 8
